"""Tests for tables published in the Spark catalog."""

import pytest
from pyspark.errors import PySparkException

from smeltery.sources.named_tables import ExternalTableCatalog
from tests.support import assert_rows


def test_catalog_table_exposes_only_latest_committed_snapshot(spark, tmp_path):
    catalog = ExternalTableCatalog(spark, f"{tmp_path}/it's here")
    catalog.append("shelf.numbers", spark.range(2))
    catalog.replace(
        "shelf.numbers", spark.sql("SELECT id + 10 AS id FROM shelf.numbers")
    )
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        catalog.replace(
            "shelf.numbers", spark.range(9).selectExpr("1 div (id - 8) AS id")
        )
    catalog.append("shelf.numbers", spark.range(1))
    assert_rows(spark.sql("FROM shelf.numbers"), [(0,), (10,), (11,)])
    catalog.replace("shelf.numbers", spark.sql("SELECT 'other' AS columns"))
    assert_rows(spark.newSession().table("shelf.numbers"), [("other",)])


def test_replace_rejects_unowned_table(spark, tmp_path):
    spark.range(1).write.saveAsTable("not_ours")
    with pytest.raises(ValueError, match="not published by"):
        ExternalTableCatalog(spark, str(tmp_path)).replace("not_ours", spark.range(5))
    assert spark.table("not_ours").count() == 1
