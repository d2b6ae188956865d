"""Every job with expected SQL returns exactly what DuckDB returns for it."""

import pytest

from compare import compare
from tickframe.plans import jobs

NAMES = jobs.expected_sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_expected_sql(spark, small_store, name):
    compare(getattr(jobs, f"{name}_job")(spark, small_store), small_store, jobs.expected_sql(name))


def test_ordered_results_keep_their_order(spark, small_store):
    compare(jobs.fetch_ticks_job(spark, small_store), small_store, jobs.expected_sql("fetch_ticks"),
            ordered=True)


def test_registered_brokers_and_pairs_match_sql_apart_from_run_time(spark, small_store, odd_store):
    for folder in (small_store, odd_store):
        brokers = jobs.register_brokers_job(spark, folder).drop("created_at")
        compare(brokers, folder, jobs.REGISTERED_BROKERS_SQL)
        pairs = jobs.register_pairs_job(spark, folder).drop("created_at")
        compare(pairs, folder, jobs.REGISTERED_PAIRS_SQL)
