"""Test expectations declared as decorators on dataset definitions."""

import pytest
from pyspark.errors import PySparkException

from smeltery.operators.declared import expect, expect_or_drop, expect_or_fail
from tests.support import assert_rows, frame


@expect("modest", "amount < 100")
@expect_or_drop("positive", "amount > 0")
@expect_or_fail("named", "name IS NOT NULL")
def payments(source):
    return source.select("name", "amount")


def test_streaming_rules_all_evaluate_same_rows(spark, tmp_path):
    input_df = frame(
        spark, "name string, amount int", [("a", 1), ("b", 100), ("c", 0), ("d", None)]
    )
    input_df.write.parquet(f"{tmp_path}/inbox")
    writer = payments(
        spark.readStream.schema(input_df.schema).parquet(f"{tmp_path}/inbox")
    ).writeStream
    query = writer.trigger(availableNow=True).start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/checkpoint"
    )
    query.awaitTermination()
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), [("a", 1), ("b", 100)])
    metrics = query.lastProgress.observedMetrics["payments"]
    assert metrics.asDict() == {
        "checked_rows": 4,
        "modest": 2,
        "positive": 2,
        "named": 0,
    }


def test_fail_rule_raises_even_if_row_would_be_dropped(spark):
    with pytest.raises(PySparkException, match="a row of payments breaks named"):
        payments(frame(spark, "name string, amount int", [("a", 1), (None, 0)])).count()
