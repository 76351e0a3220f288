"""Test that corpus jobs recompute identical rows after executor loss."""

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, make_sample_texts
from walletscore.llm.cross_entropy import cross_entropy_difference
from walletscore.llm.packing import chunk_documents, pack_best_fit


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks, leaving only shared storage intact."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs().keys():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def scores(given, tokenizer_path):
    return cross_entropy_difference(
        given, given.where("doc_id % 2 = 0"), block_bytes=50_000
    )


def pack_documents(given, tokenizer_path):
    return pack_best_fit(
        chunk_documents(given, tokenizer_path, end_id=0), pieces_per_group=20
    )


@pytest.mark.parametrize("job", [scores, pack_documents])
def test_recomputes_same_rows_after_executor_loss(
    spark, as_if_large, tokenizer_path, job
):
    result_df = job(documents(spark, make_sample_texts()), tokenizer_path)
    expected = [tuple(row) for row in result_df.collect()]
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)
