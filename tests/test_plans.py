"""Physical plan properties: filters and projections reach the scan, attribution is
a broadcast nested-loop join over one scan, shuffles appear only where grouping
needs them, and Python runs only in the payload encoder."""

from __future__ import annotations

from tests.conftest import data_root
from tremora.plans import catalog, indicators, seismic


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_seismic_stats_plan(spark):
    df = seismic.seismic_stats(spark, data_root("sf0.001"))
    text = _formatted(df)
    assert text.count("quake_catalog.parquet]") == 1
    assert "GreaterThan(time,1995)" in text and "IsNotNull(mag)" in text
    assert "ReadSchema: struct<time:string,mag:string,place:string>" in text
    plan = _plan(df)
    assert "BroadcastNestedLoopJoin" in plan
    assert "CartesianProduct" not in plan
    assert "EvalPython" not in plan
    assert "partial_count" in plan or "partial_sum" in text


def test_distinct_attribution_needs_no_shuffle(spark):
    plan = _plan(seismic.event_attribution_distinct(spark, data_root("sf0.001")))
    assert "BroadcastNestedLoopJoin" in plan
    records_side = plan.split("BroadcastExchange")[0]
    assert "hashpartitioning" not in records_side


def test_unpivot_needs_no_shuffle(spark):
    plan = _plan(indicators.arrivals_long(spark, data_root("sf0.001")))
    assert "Expand" in plan and "Exchange" not in plan


def test_latest_version_combines_map_side(spark):
    text = _formatted(catalog.catalog_latest_version(spark, data_root("sf0.001")))
    assert "partial_max_by" in text
