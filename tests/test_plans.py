"""Physical plans of the read-only jobs: no Python on executors, no single-task shuffle."""

import pytest

from tickframe import schemas
from tickframe.operators import integrity
from tickframe.plans import jobs
from tickframe.sources import archive

READ_ONLY = [
    "time_bucket", "bucket_spine", "ticks_in_buckets", "candles", "candles_with_bounds",
    "candles_clipped", "candles_all_timeframes", "resample_ticks", "tick_coverage", "latest_candle",
    "compare_broker_candles", "quarantine_quotes", "normalize_clocks", "cast_prices", "tag_quotes",
    "resolve_alias", "active_catalog", "check_constraints", "archive_plan", "ingest_throughput",
    "last_tick", "ticks_per_minute", "feed_health", "latency_summary", "feed_quality_daily",
    "ticks_for_pair", "compare_brokers", "ticks_by_alias", "ticks_wide", "fetch_ticks",
    "fetch_candles", "align_feeds", "clock_skew", "bad_tick_report", "quote_staleness",
    "feed_gaps", "spread_profile", "drop_repeated_quotes", "flag_bad_ticks",
    "number_ticks_by_high_water", "number_ticks_by_run",
]


# Jobs whose only single-task step is a scan over one summary row per time block of one
# comparison (a prefix over a single time line), never over ticks.
BLOCK_SUMMARY_SCANS = {"quote_staleness"}


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_stays_on_the_jvm_and_parallel(spark, small_store, name):
    df = getattr(jobs, f"{name}_job")(spark, small_store)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan, python_node
    if name not in BLOCK_SUMMARY_SCANS:
        assert "SinglePartition" not in plan


def test_new_keys_reach_the_ticks_without_a_shuffle_by_pair(spark):
    tables = {name: spark.createDataFrame([], schemas.TABLES[name]) for name in schemas.STORE_TABLES}
    changed, _ = integrity.cascade_rekey(spark, tables, "pairs", {2: 1002})
    plan = changed["ticks"]._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_archive_text_is_made_after_the_ticks_are_laid_out(spark):
    ticks = spark.createDataFrame([], schemas.TICKS).selectExpr("*", "1 AS broker_id", "'S' AS symbol")
    plan = archive.archive_rows(ticks)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("date_format") < plan.index("rangepartitioning")
