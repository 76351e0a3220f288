"""Language identification: logistic regression on TF-IDF character n-grams, with calibrated scores."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, pmod, struct, xxhash64

from walletscore.llm.char_ngrams import (
    NUM_BUCKETS,
    NGRAM_BATCH_BYTES,
    gram_counts,
    tf_idf,
)
from walletscore.llm.ftrl import Ftrl, fit_temperature, compute_logits, softmax
from walletscore.llm.ragged import Ragged
from walletscore.llm.workers import (
    bounded_slices,
    apply_batched_udf,
    cache_per_worker,
    sanitize_text,
    make_struct_array,
    with_struct_fields,
)
from walletscore.sources import filesystem
from walletscore.sources.workspace import drop_materialized, materialize

UNDETERMINED = "und"
MAX_EXAMPLES = 16_000
# Limits the size of the broadcast weights, which take a megabyte per language.
MAX_LANGUAGES = 256
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``weights`` has one row per n-gram hash bucket and one column per language."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by ``save``, so it can classify an unlabelled corpus."""
        metadata = json.loads(filesystem.read_text(spark, f"{path}/model.json"))
        table = spark.read.parquet(f"{path}/buckets").toArrow().sort_by("bucket")
        weights = np.asfortranarray(
            pc.list_flatten(table["weights"]).to_numpy().reshape(NUM_BUCKETS, -1)
        )
        return cls(
            tuple(metadata["languages"]),
            table["idf"].to_numpy(),
            weights,
            metadata["temperature"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a directory, which is complete once ``model.json`` exists. Never overwrites."""
        weights = Ragged(
            self.weights.ravel(), self.weights.shape[1] * np.arange(NUM_BUCKETS + 1)
        ).to_lists()
        table = pa.table(
            {"bucket": np.arange(NUM_BUCKETS), "idf": self.idf, "weights": weights}
        )
        spark.createDataFrame(table).write.parquet(f"{path}/buckets")
        metadata = {"languages": self.languages, "temperature": self.temperature}
        filesystem.write_text(spark, f"{path}/model.json", json.dumps(metadata))

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language and its calibrated probability for each text."""
        features, values = tf_idf(texts, self.idf)
        probabilities = softmax(
            compute_logits(features, values, self.weights) / self.temperature
        )
        can_classify = (features.lengths > 0) & bool(self.languages)
        labels = pa.array([*self.languages, UNDETERMINED])
        label_indices = np.where(
            can_classify, probabilities.argmax(axis=1), len(self.languages)
        )
        return make_struct_array(
            lang_pred=labels.take(label_indices),
            score=probabilities.max(axis=1) * can_classify,
        )


def train_language_model(
    labelled: DataFrame, max_examples: int = MAX_EXAMPLES, optimiser: Ftrl | None = None
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, skipping rows with a null language or no letters.

    Document frequencies are counted over all valid rows. The regression is fitted on the full texts of a
    hash-based sample of up to about ``max_examples`` distinct rows, stratified evenly by language. A fifth
    of the sample is held out to fit the temperature. Empty input produces a model with no languages.
    """
    valid_rows = labelled.where(col("lang").isNotNull() & _has_letter())
    df = valid_rows.select(
        sanitize_text("text").alias("text"), col("lang").cast("string")
    )
    counts = dict(df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    idf = (
        np.log(
            (1 + sum(counts.values())) / (1 + _count_document_frequencies(df)),
            dtype=np.float32,
        )
        + 1
    )
    if len(counts) < 2:
        return LanguageModel(tuple(counts), idf, np.zeros((NUM_BUCKETS, 1), np.float32))

    examples = materialize(
        _vectorize_examples(_sample_examples(df, counts, max_examples), idf),
        "language-examples",
    )
    weights = np.asfortranarray(
        (optimiser or Ftrl()).fit(
            examples.where(~col("set_aside")), NUM_BUCKETS, len(counts)
        )
    )
    temperature = fit_temperature(
        *_collect_logits_and_labels(examples.where("set_aside"), weights)
    )
    drop_materialized(examples)
    return LanguageModel(tuple(counts), idf, weights, temperature)


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, using only each row's full ``text`` and no shuffle.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model has
    no languages. Ties resolve to the first language. Existing columns with the same names are replaced.
    """
    get_model = cache_per_worker(documents.sparkSession, lambda: model)
    return with_struct_fields(
        documents,
        _apply_text_udf(
            lambda texts: get_model().classify(texts), "lang_pred string, score double"
        ),
    )


def filter_by_predicted_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents predicted to be in one of ``languages`` with at least ``min_score``, with columns unchanged.

    ``languages`` defaults to all of the model's languages. A model with none only drops texts that have no letters.
    """
    if not model.languages:
        return documents.where(_has_letter())
    predictions = predict_languages(
        documents.select("text", struct("*").alias("document")), model
    )
    is_allowed = col("lang_pred").isin(
        *(model.languages if languages is None else languages)
    )
    return predictions.where(is_allowed & (col("score") >= min_score)).select(
        "document.*"
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _apply_text_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    return apply_batched_udf(
        function, result_type, sanitize_text("text"), batch_bytes=NGRAM_BATCH_BYTES
    )


def _count_document_frequencies(df: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_BUCKETS, np.int64)
        for batch in batches:
            for row_slice in bounded_slices(
                batch["text"], batch_bytes=NGRAM_BATCH_BYTES
            ):
                np.add.at(counts, gram_counts(batch["text"][row_slice])[0].values, 1)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "documents": counts[counts > 0]}
        )

    totals = (
        df.select("text")
        .mapInArrow(count_partition, "bucket long, documents long")
        .groupBy("bucket")
        .sum("documents")
    )
    buckets, doc_counts = (column.to_numpy() for column in totals.toArrow().columns)
    return np.bincount(buckets, doc_counts, NUM_BUCKETS)


def _sample_examples(
    df: DataFrame, lang_counts: dict[str, int], max_examples: int
) -> DataFrame:
    label = (array_position(lit(list(lang_counts)), col("lang")) - 1).cast("int")
    lang_count = lit(list(lang_counts.values()))[label]
    text_hash = xxhash64("text")
    sample = df.where(
        pmod(text_hash, lit(2**32)) / 2**32 * lang_count
        < max_examples / len(lang_counts)
    )
    # Skip the holdout for languages with very few texts, which need all of them for training.
    holdout = (pmod(xxhash64(text_hash), lit(_CALIBRATION_FOLDS)) == 0) & (
        lang_count > 2 * _CALIBRATION_FOLDS
    )
    return sample.select(
        "text",
        label.alias("label"),
        text_hash.alias("turn"),
        holdout.alias("set_aside"),
    ).distinct()


def _vectorize_examples(sample: DataFrame, idf: np.ndarray) -> DataFrame:
    def vectorize(texts: pa.Array) -> pa.StructArray:
        features, values = tf_idf(texts, idf)
        buckets = features.with_values(features.values.astype(np.int32))
        return make_struct_array(
            features=buckets.to_lists(), values=features.with_values(values).to_lists()
        )

    return with_struct_fields(
        sample, _apply_text_udf(vectorize, "features array<int>, values array<float>")
    ).drop("text")


def _collect_logits_and_labels(
    examples: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    def score_batch(features: pa.Array, values: pa.Array) -> pa.Array:
        batch_logits = compute_logits(
            Ragged.of_lists(features), values.flatten().to_numpy(), weights
        )
        return pa.array(list(batch_logits), pa.list_(pa.float32()))

    scored = examples.select(
        apply_batched_udf(score_batch, "array<float>", col("features"), col("values")),
        "label",
    )
    logits, labels = scored.toArrow().columns
    return (
        pc.list_flatten(logits).to_numpy().reshape(-1, weights.shape[1]),
        labels.to_numpy(),
    )
