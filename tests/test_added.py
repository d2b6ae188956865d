"""Queries added beyond the operator list, checked against brute force in pandas."""

import datetime as dt

import pandas as pd

from compare import compare
from tickframe.functions import timefn
from tickframe.plans import jobs
from tickframe.sources import store


def test_feed_gaps_match_sql(spark, small_store):
    compare(jobs.feed_gaps_job(spark, small_store), small_store, jobs.expected_sql("feed_gaps"))


def test_spread_profile_against_pandas(spark, small_store):
    got = jobs.spread_profile_job(spark, small_store).toPandas().set_index(["pair_id", "hour"]).sort_index()
    t = store.read_table(spark, small_store, "ticks").toPandas()
    t["spread"] = (t["ask"] - t["bid"]).astype(float)
    t["hour"] = pd.to_datetime(t["broker_ts"]).dt.hour
    g = t.groupby(["pair_id", "hour"])["spread"]
    want = pd.DataFrame({"ticks": g.size(), "mean_spread": g.mean(), "max_spread": g.max()}).sort_index()
    assert list(got.index) == list(want.index)
    assert (got["ticks"].values == want["ticks"].values).all()
    assert ((got["mean_spread"] - want["mean_spread"]).abs() < 1e-9).all()
    assert ((got["max_spread"] - want["max_spread"]).abs() < 1e-12).all()
    lo, hi = g.quantile(0.90), g.max()
    assert ((got["p95_spread"] >= lo - 1e-12) & (got["p95_spread"] <= hi + 1e-12)).all()


def test_time_bucket_in_sql(spark):
    timefn.register_sql_functions(spark)
    got = spark.sql("SELECT time_bucket(TIMESTAMP '2015-05-08 08:20:01.214', 900) AS b").first().b
    assert got == dt.datetime(2015, 5, 8, 8, 15)
