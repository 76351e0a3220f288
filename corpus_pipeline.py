"""Turn raw documents into packed training sequences: quality and language filtering, deduplication and packing.

Each stage takes ``(spark, docs, sf_dir)``: the Spark session, the output of the previous stage, and the
input table directory. The first three stages preserve the input schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from walletscore.llm.jaccard import drop_near_duplicates
from walletscore.llm.language import filter_by_predicted_language, train_language_model
from walletscore.llm.packing import chunk_documents, pack_best_fit
from walletscore.llm.quality import drop_low_quality
from walletscore.llm.queries import PACKING_END_ID, WORD_TOKENIZER, read_documents
from walletscore.llm.tokenization import resolve_tokenizer_path
from walletscore.sources.versions import VersionedFolder
from walletscore.sources.workspace import (
    drop_materialized,
    materialize,
    new_temp_path,
    scratch_directory,
    write_table,
)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, too short, repetitive or symbol-heavy."""
    return drop_low_quality(docs)


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents with confidence below 0.5.

    Documents with a null ``lang`` are still classified by their text. Texts with no letters are dropped.
    """
    return filter_by_predicted_language(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity on five-word shingles, keeping one row with each group's lowest id."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and sequence position. Null text counts as empty."""
    packed = pack_best_fit(
        chunk_documents(docs, resolve_tokenizer_path(WORD_TOKENIZER), PACKING_END_ID)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("language_id", filter_by_language),
    ("near_duplicates", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet.

    Only the final stage's output is retained in the shared directory.
    """
    *filters, (last_name, last_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    result_path = new_temp_path(spark, last_name)
    with scratch_directory(spark, "corpus-pipeline"):
        for name, stage in filters:
            previous, docs = docs, materialize(stage(spark, docs, sf_dir), name)
            drop_materialized(previous)
        return write_table(last_stage(spark, docs, sf_dir), result_path)


def run_resumable(spark: SparkSession, sf_dir: str, output_path: str) -> DataFrame:
    """Like ``run``, but checkpoint every stage under ``output_path`` so that an interrupted run can resume.

    Completed stages are skipped and partial writes are ignored. Use a new path whenever the input changes.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        checkpoints = VersionedFolder(spark, f"{output_path}/{name}")
        if not checkpoints.names():
            with scratch_directory(spark, name), checkpoints.publish(
                name
            ) as version_dir:
                stage(spark, docs, sf_dir).write.parquet(f"{version_dir}/rows")
        docs = spark.read.parquet(f"{checkpoints.latest()}/rows")
    return docs
