"""Brokers with a wrong zone, and brokers registered twice, on a small made-up store."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.operators import candles
from tickframe.plans import repairs
from tickframe.session import prepare, work_dir
from tickframe.sources.versions import VersionedStore

NOON = dt.datetime(2026, 3, 2, 12)


def minutes(n):
    return NOON + dt.timedelta(minutes=n)


@pytest.fixture
def changed(spark):
    prepare(spark)
    store = VersionedStore(spark, f"{work_dir(spark, 'repairs-test')}/store")
    tables = {
        "brokers": [(1, "Dummybroker", "UTC", False), (2, "FX Pro", "UTC", False), (3, " fx PRO ", "UTC", False), (4, "FX Pro", "UTC", True),
                    (5, "Other", "UTC+2", False), (6, "fx pro", "UTC", False)],
        "pairs": [(10, 2, "GOLD"), (11, 3, "GOLD"), (12, 3, "gold"), (13, 4, "GOLD"), (14, 6, "GOLD"), (15, 5, "OIL")],
        "aliases": [(1, "gold"), (2, "metal")], "pair_aliases": [(10, 1), (11, 1), (11, 2), (14, 2)],
        "timeframes": [(1, 10, 60, "M1"), (2, 11, 60, "M1"), (3, 11, 300, "M5"), (4, 14, 300, "M5"), (5, 13, 60, "M1")],
        # pair, received, number, minutes, bid
        "ticks": [(10, 0, 0, 0, 10), (10, 0, 3, 0, 11), (11, 0, 0, 0, 20), (11, 0, 1, 0, 21), (14, 0, 0, 0, 30), (11, 5, 2, 5, 22), (13, 0, 0, 0, 40), (15, 0, 0, 0, 50)],
    }
    for name, rows in tables.items():
        fields = schemas.TABLES[name].fieldNames()
        if name == "ticks":
            frame = spark.createDataFrame([(p, minutes(r), n, minutes(b), False, bid, bid, 0) for p, r, n, b, bid in rows],
                                          "pair_id int, recv_ts timestamp, tick_no int, broker_ts timestamp, is_bad boolean, bid int, ask int, volume int")
        else:
            frame = spark.createDataFrame(rows, fields[:len(rows[0])])
        for field in fields:
            if field not in frame.columns:
                frame = frame.withColumn(field, F.lit(None))
        store.replace(name, frame)
    store.replace("candles", candles.candles_all_timeframes(store.read("ticks"), store.read("timeframes")))
    store.commit()
    return store


def rows(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_merged_brokers_keep_every_tick(spark, changed):
    before = changed.read("ticks").count()
    found = repairs.merge_duplicate_brokers(changed)
    assert rows(found, "pair_id", "recv_ts", "tick_no", "old_pair_id", "old_tick_no") == Counter(
        [(10, NOON, 4, 11, 0), (10, NOON, 5, 11, 1), (10, NOON, 6, 14, 0), (10, minutes(5), 0, 11, 2)])
    seen = VersionedStore(spark, changed.path)
    assert seen.read("ticks").count() == before
    assert rows(seen.read("brokers"), "broker_id") == Counter([(1,), (2,), (4,), (5,)])
    assert rows(seen.read("pairs"), "pair_id", "broker_id") == Counter([(10, 2), (12, 2), (13, 4), (15, 5)])
    assert rows(seen.read("pair_aliases"), "pair_id", "alias_id") == Counter([(10, 1), (10, 2)])
    assert rows(seen.read("timeframes"), "timeframe_id", "pair_id", "seconds") == Counter([(1, 10, 60), (3, 10, 300), (5, 13, 60)])
    wanted = candles.candles_all_timeframes(seen.read("ticks"), seen.read("timeframes"))
    assert rows(seen.read("candles"), *schemas.CANDLE_COLUMNS) == rows(wanted, *schemas.CANDLE_COLUMNS)
    assert repairs.merge_duplicate_brokers(seen).count() == 0


def test_a_new_zone_moves_broker_times_and_candles(spark, changed):
    old = rows(changed.read("candles").filter("timeframe_id <> 1"), *schemas.CANDLE_COLUMNS)
    found = repairs.correct_broker_zone(changed, 2, "Europe/Athens")
    assert rows(found, "pair_id", "tick_no", "broker_ts", "old_broker_ts") == Counter([(10, n, minutes(-120), NOON) for n in (0, 3)])
    seen = VersionedStore(spark, changed.path)
    assert rows(seen.read("brokers").filter("broker_id = 2"), "broker_tz") == Counter([("Europe/Athens",)])
    assert rows(seen.read("ticks").filter("pair_id = 10"), "broker_ts", "broker_date") == Counter({(minutes(-120), NOON.date()): 2})
    # The bucket at noon has no tick any more; no candle is added for the one at ten.
    assert rows(seen.read("candles"), *schemas.CANDLE_COLUMNS) == old
    assert repairs.correct_broker_zone(seen, 2, "Europe/Athens").count() == 0
    for broker, zone in ((5, "UTC"), (99, "UTC"), (2, "UTC+3")):
        assert repairs.correct_broker_zone(seen, broker, zone).count() == 0
    assert VersionedStore(spark, changed.path).read("brokers").filter("broker_tz = 'UTC+2'").count() == 1
