"""Queries that load, clean and audit the raw inputs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from walletscore.operators import audits, cleaning, uploads
from walletscore.operators.cleaning import TRANSACTION_COLUMNS
from walletscore.operators.custom_rules import apply_action_rules
from walletscore.plans.base_tables import write_coercion_audit, write_transactions
from walletscore.plans.ingestion import UploadStore, validate_uploads
from walletscore.queries import inputs
from walletscore.sources.tables import read_table
from walletscore.sources.workspace import new_temp_path, write_table


def clean_transactions(
    spark: SparkSession, data_dir: str, run_time: datetime = inputs.RUN_TIME
) -> DataFrame:
    """Cast and categorise the main feed and write it to a table; only rows without a wallet are dropped."""
    feed = read_table(spark, data_dir, "lending_txns")
    cleaned = cleaning.clean_transactions(feed, run_time).select(
        "tx_id", *TRANSACTION_COLUMNS, "token", "received_at"
    )
    table, _ = write_transactions(cleaned, new_temp_path(spark, "transactions"))
    return table


def normalize_chain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the nested cross-chain feed to the transaction schema; the persisted table also retains the tags."""
    table = write_table(
        inputs.chain_events(spark, data_dir), new_temp_path(spark, "chain-events")
    )
    return table.select(
        "event_id",
        *TRANSACTION_COLUMNS,
        "token",
        "on_behalf_of",
        "network",
        "protocol",
        "tx_hash",
    )


def ingest_json_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploaded JSON files with varying schemas into one table of cleaned transactions."""
    store = UploadStore(spark, new_temp_path(spark, "uploads"), inputs.RUN_TIME)
    store.ingest(read_table(spark, data_dir, "json_exports"))
    return store.transactions()


def validate_json_exports(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report each uploaded file's JSON structure and record count, and quarantine invalid files."""
    return validate_uploads(
        read_table(spark, data_dir, "json_exports"),
        new_temp_path(spark, "quarantine"),
        strict,
    )


def resolve_export_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source fields mapped to wallet, action, amount and timestamp for each non-empty upload."""
    inspected = uploads.inspect_documents(read_table(spark, data_dir, "json_exports"))
    return inspected.where(col("record_count") > 0).select(
        "file_id", *uploads.FIELD_COLUMNS
    )


def json_object_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten uploads with a top-level JSON object into dotted paths and leaf values."""
    return uploads.flatten_objects(
        read_table(spark, data_dir, "json_exports"), "file_id"
    )


def coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record every raw value that cleaning drops, replaces or passes through as suspect."""
    return write_coercion_audit(
        read_table(spark, data_dir, "lending_txns"),
        new_temp_path(spark, "coercion-audit"),
    )


def action_category_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each action name's category and flag names that match zero or multiple categories."""
    return audits.action_category_audit(inputs.transactions(spark, data_dir))


def custom_action_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorise each cross-chain event with the user-defined rule table, alongside its built-in category."""
    return apply_action_rules(
        inputs.chain_events(spark, data_dir),
        read_table(spark, data_dir, "action_rules"),
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main feed's raw, dropped and retained row counts, wallet count and time range."""
    return audits.load_summary(
        read_table(spark, data_dir, "lending_txns"),
        inputs.transactions(spark, data_dir),
    )


def action_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per action category, most frequent first."""
    return audits.action_frequency(inputs.transactions(spark, data_dir))
