"""Test the language classifier's held-out accuracy, FTRL optimizer and calibration."""

import statistics
import zlib

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import length

from tests.comparison import assert_same_rows, collect_by_key
from tests.llm.corpus import (
    documents,
    load_documents,
    make_sample_texts,
    with_conflicting_columns,
)
from walletscore.llm.ftrl import Ftrl, fit_temperature, softmax
from walletscore.llm.language import (
    LanguageModel,
    filter_by_predicted_language,
    predict_languages,
    train_language_model,
)
from walletscore.llm.queries import document_languages, read_documents
from walletscore.llm.ragged import Ragged
from walletscore.sources.tables import create_small_dataframe


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return train_language_model(read_documents(spark, data_dir), max_examples=300)


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_dir):
    predictions = collect_by_key(document_languages(spark, data_dir), "doc_id")
    rows = load_documents(data_dir)
    held_out = [row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0]
    assert len(predictions) == len(rows)
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id, row in predictions.items() if row["held_out"]
    }
    accuracy = statistics.fmean(
        predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out
    )
    assert accuracy >= 0.98
    assert statistics.fmean(
        predictions[row["doc_id"]]["score"] for row in held_out
    ) == pytest.approx(accuracy, abs=0.04)


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*make_sample_texts(), "́ ² ½"]
    docs = with_conflicting_columns(documents(spark, texts), "score", "lang")
    for doc_id, row in collect_by_key(predict_languages(docs, model), "doc_id").items():
        if any(map(str.isalpha, texts[doc_id] or "")):
            assert row["lang_pred"] in model.languages and 0.25 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)


def test_filter_keeps_requested_languages_and_drops_unknown_scripts(
    spark, data_dir, model
):
    long_docs = read_documents(spark, data_dir).where(length("text") > 1000)
    docs = with_conflicting_columns(long_docs, "score", "document")
    assert filter_by_predicted_language(docs, model).columns == docs.columns
    assert filter_by_predicted_language(docs, model).count() >= 0.99 * docs.count()
    assert {
        row["lang"]
        for row in filter_by_predicted_language(docs, model, languages=["de"]).collect()
    } == {"de"}
    assert (
        filter_by_predicted_language(
            documents(spark, ["日本語のテキストです" * 9, None, "123"]), model
        ).collect()
        == []
    )


def test_saved_model_round_trips_and_is_not_overwritten(spark, tmp_path, model):
    model.save(spark, str(tmp_path))
    loaded_model = LanguageModel.load(spark, str(tmp_path))
    docs = documents(spark, make_sample_texts())
    assert_same_rows(
        predict_languages(docs, loaded_model), predict_languages(docs, model)
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        model.save(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("labelled", "expected"),
    [
        ([], ["und", "und"]),
        ([("abc", None), (None, "xx"), ("12", "yy")], ["und", "und"]),
        ([("abc", "xx")] * 2, ["xx", "xx"]),
        ([("abc abd", "xx"), ("xyz zyx", "yy"), ("xyz zyx", "yy")], ["xx", "yy"]),
    ],
)
def test_trains_on_empty_or_minimal_data(spark, labelled, expected):
    tiny_model = train_language_model(
        create_small_dataframe(spark, labelled, "text string, lang string")
    )
    docs = documents(spark, ["abc", "xyz", None])
    assert_same_rows(
        predict_languages(docs, tiny_model).select("doc_id", "lang_pred"),
        enumerate([*expected, "und"]),
    )
    assert filter_by_predicted_language(docs, tiny_model).count() == 2


def test_ftrl_updates_match_published_algorithm():
    optimizer = Ftrl(alpha=0.5, beta=1.0, l1=0.3, l2=0.1)
    rng = np.random.default_rng(0)
    state, (z, n) = np.zeros((2, 30, 3)), np.zeros((2, 30, 3))
    for _ in range(50):
        features = np.sort(rng.choice(30, 4, replace=False))
        values = rng.random(4)
        label = rng.integers(3)
        x = np.bincount(features, values, 30)
        w = np.where(
            abs(z) <= 0.3, 0, -(z - np.sign(z) * 0.3) / ((1 + np.sqrt(n)) / 0.5 + 0.1)
        )
        g = np.outer(x, np.exp(x @ w) / np.exp(x @ w).sum() - np.eye(3)[label])
        z = z + g - (np.sqrt(n + g * g) - np.sqrt(n)) / 0.5 * w
        n = n + g * g
        optimizer.update(
            state, Ragged(features, np.array([0, 4])), values, np.array([label])
        )
    assert (
        np.allclose(state, [z, n]) and 0 < (optimizer.weights(*state) == 0).mean() < 1
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(scale=2, size=(5_000, 4))
    labels = np.array([rng.choice(4, p=row) for row in softmax(logits)])
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
