"""Tests that streaming results match batch results regardless of arrival order and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_tables
from tests.comparison import assert_matches_sql, assert_same_rows
from walletscore.queries import ingestion, scores, streams
from walletscore.queries.inputs import RUN_TIME
from walletscore.queries.sql import build_sql
from walletscore.sources.tables import stream_table
from walletscore.streaming.ingest import DailyActivityStream, UploadStream
from walletscore.streaming.wallets import (
    RuleScoreStream,
)


def run_with_restarts(spark, tmp_path, table, rows, job_cls, *job_args):
    """Stream shuffled rows to a job in three files, simulating failures before and after a batch commit."""
    input_dir = tmp_path / f"{table}.parquet"
    job_dir = tmp_path / "job"
    input_dir.mkdir()
    shuffled = random.Random(8).sample(rows, len(rows))

    def write_input_file(part):
        odd_tables.write_table(input_dir / f"{part}.parquet", table, shuffled[part::3])

    def run_job(cls):
        job = cls(spark, str(job_dir), *job_args)
        job.catch_up(stream_table(spark, str(tmp_path), table, bytes_per_batch=1))
        return job

    class FailBeforeCommitJob(job_cls):
        def write(self, *args):
            super().write(*args)
            raise RuntimeError("stopped on purpose")

    write_input_file(0)
    run_job(job_cls)
    # Clear the commit log so that Spark replays a batch whose tables were already written.
    for entry in (job_dir / "checkpoint" / "commits").iterdir():
        entry.unlink()
    write_input_file(1)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        run_job(FailBeforeCommitJob)
    write_input_file(2)
    return run_job(job_cls)


def run_on_feed(spark, tmp_path, job_cls, *job_args):
    return run_with_restarts(
        spark,
        tmp_path,
        "lending_txns",
        odd_tables.generate_feed_rows(),
        job_cls,
        *job_args,
    )


def test_daily_activity_stores_all_late_rows_separately(spark, odd_dir, tmp_path):
    job = run_on_feed(spark, tmp_path, DailyActivityStream, RUN_TIME)
    assert_matches_sql(job.table(), build_sql("daily_activity"), odd_dir)
    assert (
        job.late_rows().count()
        == sum(row["late_rows"] for row in job.table().collect())
        > 0
    )


def test_upload_stream_matches_batch_ingestion(spark, odd_dir, tmp_path):
    job = run_with_restarts(
        spark,
        tmp_path,
        "json_exports",
        odd_tables.generate_upload_rows(),
        UploadStream,
        RUN_TIME,
    )
    transactions_df = job.uploads.transactions()
    ledger_df = job.table()
    assert_same_rows(transactions_df, ingestion.ingest_json_exports(spark, odd_dir))
    assert_same_rows(ledger_df, streams.stream_json_ingest(spark, odd_dir))
    validation_df = ingestion.validate_json_exports(spark, odd_dir).drop("accepted")
    assert_same_rows(ledger_df.select(*validation_df.columns), validation_df)
    stored_counts_df = ledger_df.where("stored_rows > 0").select(
        "file_id", "stored_rows"
    )
    assert_same_rows(stored_counts_df, transactions_df.groupBy("file_id").count())
    assert job.uploads.quarantine().count() == 11


def test_default_run_time_persists_across_restarts(spark, tmp_path):
    assert (
        RuleScoreStream(spark, str(tmp_path)).run_time
        == RuleScoreStream(spark, str(tmp_path)).run_time
    )
