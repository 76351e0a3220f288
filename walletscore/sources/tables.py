"""Schemas and readers for the input tables, each a Parquet file or directory under the data directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "lending_txns": """
        tx_id bigint, user_wallet string, tx_action string, amount string, tx_timestamp string,
        token string, received_at timestamp""",
    "json_exports": "file_id bigint, file_name string, received_at timestamp, json_text string",
    "chain_events": """
        event_id bigint, network string, protocol string, tx_hash string, account_address string,
        method_name string, block_timestamp bigint,
        payload struct<amount: double, token: string, on_behalf_of: string>, tags array<string>""",
    "score_requests": "request_id bigint, wallet_address string, lender string, requested_at timestamp",
    "wallet_ratings": "rating_id bigint, wallet_address string, rating double, rated_at timestamp",
    "action_rules": "rule_id bigint, rule_order int, protocol string, match_text string, category string",
    "loan_terms": "term_id bigint, wallet_address string, term_days int, valid_from timestamp",
    "token_prices": "quote_id bigint, token string, price double, quoted_at timestamp",
}

BYTES_PER_MICRO_BATCH = 2**40


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    bytes_per_batch: int = BYTES_PER_MICRO_BATCH,
) -> DataFrame:
    """Read an input table as a file stream, processing any backlog in size-limited micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # The braces make the path a glob, so the file source also accepts a single file.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as model metrics, without using Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, schema=to_arrow_schema(struct)), struct
    )
