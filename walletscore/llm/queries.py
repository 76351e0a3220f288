"""Predefined corpus queries. Each takes a session and a directory with ``documents`` and ``labels`` Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    size,
    zeroifnull,
)

from walletscore.llm.cross_entropy import cross_entropy_difference
from walletscore.llm.jaccard import JaccardJoin, JaccardSettings
from walletscore.llm.language import predict_languages, train_language_model
from walletscore.llm.packing import chunk_documents, pack_best_fit
from walletscore.llm.piece_model import PieceModel
from walletscore.llm.pieces import decode_pieces, encode_pieces
from walletscore.llm.quality import measure_quality
from walletscore.llm.token_counts import (
    characters_within,
    total_tokens,
    with_prefix_counts,
)
from walletscore.llm.token_store import TokenStore
from walletscore.llm.tokenization import resolve_tokenizer_path
from walletscore.llm.workers import sanitize_text
from walletscore.sources.workspace import new_temp_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
PACKING_END_ID, STORE_END_ID = 0, 2
TOKEN_LIMIT = 4096


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, which has at least ``doc_id``, ``text`` and ``lang``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference; lower is closer to those labelled high-quality and non-toxic."""
    target = spark.read.parquet(f"{data_dir}/labels.parquet").where(
        (col("quality") == 1) & (col("toxic") == 0)
    )
    return cross_entropy_difference(read_documents(spark, data_dir), target)


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates into connected components, using a 90% Jaccard threshold on three-word shingles."""
    settings = JaccardSettings(words_per_shingle=3, min_percent=90)
    return JaccardJoin(read_documents(spark, data_dir), settings).components()


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token training sequences, returning each chunk's placement and token id checksum."""
    chunks = chunk_documents(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        PACKING_END_ID,
    )
    return pack_best_fit(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each text into SentencePiece ids and check whether it round-trips through decoding."""
    model = PieceModel.load(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded = encode_pieces(
        read_documents(spark, data_dir).select("doc_id", "text"), model
    )
    return decode_pieces(encoded, model, text="decoded").select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == sanitize_text("text")).alias("round_trip"),
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    output_path: str | None = None,
) -> DataFrame:
    """Write all token ids to a compressed store and read back each document's offset, token count and checksum."""
    store = TokenStore(spark, output_path or new_temp_path(spark, "token-store"))
    store.write(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        STORE_END_ID,
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on an 80% split and predict the language of every document."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
    documents = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = train_language_model(documents.where(~col("held_out")))
    return predict_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition and symbol metrics for each document and flag whether it passes the quality rules."""
    metrics = measure_quality(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).drop("text")
    first_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return metrics.select(
        *first_cols, *(name for name in metrics.columns if name not in first_cols)
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and how many of its characters fit within the 4,096-token limit."""
    model = PieceModel.load(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return with_prefix_counts(read_documents(spark, data_dir), model).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        total_tokens().alias("n_tokens"),
        (total_tokens() > TOKEN_LIMIT).alias("over_limit"),
        characters_within(TOKEN_LIMIT).alias("chars_within_limit"),
    )
