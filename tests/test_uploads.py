"""Tests for JSON upload ingestion. The malformed documents are synthetic test data."""

import json
import math
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, collect_by_key
from walletscore.operators.cleaning import TRANSACTION_COLUMNS, clean_transactions
from walletscore.queries import ingestion
from walletscore.queries.inputs import RUN_TIME
from walletscore.sources.tables import read_table, create_small_dataframe


def documents(spark, *texts):
    return create_small_dataframe(
        spark, enumerate(texts), "file_id long, json_text string"
    )


def read_records_by_file(data_dir):
    """Parse the records of each valid upload in plain Python, keeping numbers as strings."""
    records_by_file = {}
    for upload in pq.read_table(Path(data_dir, "json_exports.parquet")).to_pylist():
        try:
            root = json.loads(upload["json_text"] or "", parse_int=str, parse_float=str)
        except ValueError:
            continue
        if isinstance(root, dict):
            root = (
                root["transactions"]
                if "transactions" in root
                else pd.json_normalize(root).to_dict("records")
            )
        if isinstance(root, list) and all(isinstance(record, dict) for record in root):
            records_by_file[upload["file_id"]] = root
    return records_by_file


def test_record_counts_match_plain_python(spark, data_dir):
    accepted_df = (
        ingestion.validate_json_exports(spark, data_dir)
        .where("accepted")
        .select("file_id", "record_count")
    )
    assert_same_rows(
        accepted_df,
        [
            (file_id, len(records))
            for file_id, records in read_records_by_file(data_dir).items()
        ],
    )


def test_ingestion_matches_cleaned_reference_records(spark, data_dir, as_if_large):
    fields_by_file = collect_by_key(
        ingestion.resolve_export_fields(spark, data_dir), "file_id"
    )
    defaults = {
        "user": "unknown",
        "action": "unknown",
        "amount": "1",
        "timestamp": None,
    }

    def get_raw_value(file_id, record, role):
        field_name = fields_by_file[file_id][f"{role}_field"]
        value = record.get(field_name) if field_name else defaults[role]
        return value if isinstance(value, str) else None

    rows = [
        (file_id, index, *(get_raw_value(file_id, record, role) for role in defaults))
        for file_id, records in read_records_by_file(data_dir).items()
        for index, record in enumerate(records)
    ]
    schema = "file_id long, record_index long, user string, action string, amount string, timestamp string"
    expected_df = clean_transactions(
        create_small_dataframe(spark, rows, schema), RUN_TIME
    )
    ingested_df = ingestion.ingest_json_exports(spark, data_dir)
    assert_same_rows(
        ingested_df, expected_df.select("file_id", "record_index", *TRANSACTION_COLUMNS)
    )


def test_flattened_paths_match_pandas(spark, data_dir):
    objects_df = ingestion.validate_json_exports(spark, data_dir).where(
        "status IN ('object', 'wrapped')"
    )
    json_df = (
        read_table(spark, data_dir, "json_exports")
        .join(objects_df, "file_id")
        .select("file_id", "json_text")
    )
    expected = [
        (file_id, path)
        for file_id, text in json_df.collect()
        for path in pd.json_normalize(json.loads(text))
    ]
    assert_same_rows(
        ingestion.json_object_flatten(spark, data_dir).select("file_id", "path"),
        expected,
    )
