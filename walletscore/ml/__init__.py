"""Fitted models: feature scaling, tree regressors and the anomaly detector."""
