"""Structured Streaming jobs whose results are independent of arrival order, batch sizes and restarts."""
