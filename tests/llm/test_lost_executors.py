"""Tests that query results are unchanged after executor shuffle output is lost."""

import pytest

from gaugeflow.llm import queries
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.length_bucket_batches,
        queries.best_inner_products,
        queries.repeated_span_digests,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, recorded, query):
    result = query(spark, recorded)
    expected = result.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result.collect(), expected)
