"""Test the corpus pipeline with injected bad documents, and every corpus query on edge-case and empty tables."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    load_documents,
    split_words,
)
from walletscore.llm import queries
from walletscore.sources import filesystem
from walletscore.sources.workspace import materialize, scratch_directory

CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "ids",
    "block",
    "piece",
    "length",
    "component_id",
    "document",
    "held_out",
    "decoded",
)
PER_DOCUMENT_QUERIES = [
    queries.language_model_scores,
    queries.similar_document_groups,
    queries.packed_pieces,
    queries.piece_encodings,
    queries.stored_token_ids,
    queries.document_languages,
    queries.document_quality,
    queries.document_token_counts,
]


def write_tables(directory, rows):
    """Write ``(doc_id, text, lang)`` rows with extra conflicting columns, plus a labels table for some ids."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            **dict.fromkeys(("text", "lang", *CONFLICTING_COLUMNS), pa.string()),
        }
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    labels = pa.table(
        {
            "doc_id": [0, 4, 5, None],
            "quality": [1, 1, None, 1],
            "toxic": [0, 0, 0, None],
        }
    )
    pq.write_table(table, Path(directory, "documents.parquet"))
    pq.write_table(labels, Path(directory, "labels.parquet"))
    return str(directory)


def test_each_stage_drops_only_its_injected_documents(spark, data_dir, tmp_path):
    def is_clean(text):
        return 100 < 0.6 * len(split_words(text)) < len(
            set(split_words(text))
        ) and not {"|", "#"} & set(text)

    # Near duplicates have similar lengths, so keeping one text per language and length bucket excludes them.
    candidates = (row for row in load_documents(data_dir) if is_clean(row["text"]))
    by_bucket = {
        (row["lang"], len(row["text"]).bit_length()): row for row in candidates
    }
    clean_rows = [
        (doc_id, row["text"], row["lang"])
        for doc_id, row in enumerate(by_bucket.values())
    ]
    _, text, lang = clean_rows[0]
    digits = " ".join(map(str, range(99)))
    ideographs = " ".join(map(chr, range(20_000, 20_099)))
    injected_rows = {
        "quality_rules": [
            (100, None, lang),
            (101, "too short", lang),
            (102, text + text, lang),
        ],
        "language_id": [(200, digits, lang), (201, ideographs, None)],
        "near_duplicates": [
            (300, text, None),
            (301, replace_random_words(text, 1, 1), lang),
            clean_rows[1],
        ],
    }
    input_dir = write_tables(
        tmp_path,
        [*clean_rows, *(row for rows in injected_rows.values() for row in rows)],
    )

    docs = input_docs = queries.read_documents(spark, input_dir)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        del injected_rows[name]
        docs = materialize(stage(spark, docs, input_dir), name)
        expected = [
            *clean_rows,
            *(row for rows in injected_rows.values() for row in rows),
        ]
        assert docs.dtypes == input_docs.dtypes
        assert sorted(row["doc_id"] for row in docs.collect()) == sorted(
            row[0] for row in expected
        )
    with scratch_directory(spark, "whole-run") as scratch_dir:
        assert {
            row["doc_id"] for row in corpus_pipeline.run(spark, input_dir).collect()
        } == {row[0] for row in clean_rows}
        assert len(filesystem.list_names(spark, scratch_dir)) == 1


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    def failing_stage(spark, docs, sf_dir):
        return docs.selectExpr("CAST(raise_error('stopped') AS STRING) AS text")

    input_dir = write_tables(
        tmp_path, [(1, generate_text(1, 50), "xx"), (2, "too short", "xx")]
    )
    output_dir = f"{tmp_path}/out"
    quality, *_, packing = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [quality, (packing[0], failing_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_resumable(spark, input_dir, output_dir)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(quality[0], failing_stage), packing]
    )
    assert [
        row["doc_id"]
        for row in corpus_pipeline.run_resumable(spark, input_dir, output_dir).collect()
    ] == [1]


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_returns_one_result_per_edge_case_row(spark, tmp_path, query):
    rows = [
        (doc_id, text, ("xx", "yy", None)[doc_id % 3])
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [rows[4], rows[0], (None, "no id", "xx"), (None, None, None)]
    result = query(spark, write_tables(tmp_path, rows)).collect()
    assert sorted(str(row["doc_id"]) for row in result) == sorted(
        str(row[0]) for row in rows
    )


@pytest.mark.parametrize("query", [*PER_DOCUMENT_QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path, [])).collect() == []
