"""Constraint reports on a store with violations planted on purpose."""

import datetime as dt

from pyspark.sql import functions as F

from compare import compare
from tickframe import schemas
from tickframe.operators import integrity
from tickframe.plans import jobs
from tickframe.session import work_dir
from tickframe.sources import store


def test_planted_violations_are_reported(spark, small_store):
    tables = {n: store.read_table(spark, small_store, n) for n in schemas.STORE_TABLES}
    t = tables["ticks"].select(*schemas.TICK_COLUMNS)
    # Made-up damage: repeated tick keys, a tick of an unknown pair, a null key part,
    # an over-long symbol and a pair of a missing broker.
    dup = t.limit(3)
    stray = t.limit(1).withColumn("pair_id", F.lit(999))
    nulled = t.limit(1).withColumn("tick_no", F.lit(None).cast("int"))
    tables["ticks"] = t.unionByName(dup).unionByName(stray).unionByName(nulled)
    long_pair = spark.createDataFrame(
        [(900, 77, "X" * 20, None, None, dt.datetime(2026, 1, 1))], schemas.PAIRS)
    tables["pairs"] = tables["pairs"].unionByName(long_pair)
    target = work_dir(spark, "constraints")
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{target}/{name}.parquet")
    report = integrity.check_constraints(
        {n: store.read_table(spark, target, n) for n in schemas.STORE_TABLES}).cache()
    kinds = {(r.kind, r.table_name, r.column_name) for r in report.collect()}
    assert ("duplicate", "ticks", "pair_id|recv_ts|tick_no") in kinds
    assert ("orphan", "ticks", "pair_id") in kinds
    assert ("null", "ticks", "tick_no") in kinds
    assert ("length", "pairs", "symbol") in kinds
    assert ("orphan", "pairs", "broker_id") in kinds
    compare(jobs.check_constraints_job(spark, target), target, jobs.expected_sql("check_constraints"))
