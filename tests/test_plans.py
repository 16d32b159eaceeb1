"""The physical plans have the shape large inputs need."""

import importlib

import pytest

from eventlens.plans import behavior, commerce, sensors, traffic
from tests.compare import data_dir

BATCH_MODULES = ["ingest", "commerce", "ads", "behavior", "traffic", "security", "payments", "sensors",
                 "marketing", "text", "journeys"]
WRITING_JOBS = {"visit_log_ingest", "access_log_ingest", "sensor_log_ingest", "top_products_by_area",
                "behavior_daily_archive", "sensor_level_routing", "ad_click_blacklist", "products_ordered_together"}


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _jobs():
    out = []
    for m in BATCH_MODULES:
        mod = importlib.import_module(f"eventlens.plans.{m}")
        for name in dir(mod):
            fn = getattr(mod, name)
            code = getattr(fn, "__code__", None)
            if (code is not None and getattr(fn, "__module__", "") == mod.__name__ and not name.startswith("_")
                    and code.co_varnames[:2] == ("spark", "data_dir") and name not in WRITING_JOBS):
                out.append((m, name))
    return out


@pytest.mark.parametrize("module,name", _jobs())
def test_no_cartesian_product(spark, module, name):
    df = getattr(importlib.import_module(f"eventlens.plans.{module}"), name)(spark, data_dir("sf0.001"))
    text = plan(df)
    assert "CartesianProduct" not in text
    assert "BatchEvalPython" not in text


def test_global_top_k_is_not_a_full_sort(spark):
    text = plan(commerce.hot_categories_top10(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in text


def test_filters_and_columns_reach_the_scan(spark):
    df = behavior.page_views_hourly(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv)]" in text
    assert "ReadSchema: struct<behavior:string,ts:bigint>" in text


def test_global_scans_window_per_range(spark):
    assert "hashpartitioning(_range" in plan(sensors.sensor_running_total(spark, data_dir("sf0.001")))


def test_log_parsing_stays_in_the_jvm(spark):
    for df in (commerce.actions(spark, data_dir("sf0.001")), sensors.readings(spark, data_dir("sf0.001")),
               traffic.requests(spark, data_dir("sf0.001"))):
        assert "Python" not in plan(df)


def test_per_key_sequences_are_split_by_range(spark):
    for df in (sensors.sensor_running_stats(spark, data_dir("sf0.001")),
               sensors.sensor_jump_alerts(spark, data_dir("sf0.001")),
               commerce.page_conversion_rates(spark, data_dir("sf0.001"))):
        text = plan(df)
        assert "_range" in text and "hashpartitioning(" in text
        window_parts = [line for line in text.splitlines() if "Window [" in line]
        assert window_parts and all("_range" in line for line in window_parts if "lag(" in line or "row_number" in line)


def test_threshold_lookup_is_a_hash_join(spark):
    from eventlens.plans import sensors
    plan = sensors.sensor_threshold_control(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "BroadcastHashJoin" in plan


def test_wide_tables_are_not_broadcast(spark):
    from eventlens.operators.joins import bounded_broadcast
    wide = spark.range(10).selectExpr("id", "repeat('x', 1000) AS text")
    assert bounded_broadcast(wide, max_bytes=5000) is wide
    assert bounded_broadcast(wide, max_bytes=50_000) is not wide
