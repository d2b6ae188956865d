"""Zones, rounding and rejects on small made-up quotes, odd rows included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.functions import decimals
from tickframe.operators import catalog, clean, sequence
from tickframe.plans import ingest


def _quote(seq, broker_tz="UTC", machine_tz="UTC", bid=1.0, ask=1.1, last=0.0, volume=1,
           epoch=1431072000, recv=dt.datetime(2015, 5, 8, 8, 0, 0), broker="B", symbol="S", demo=False):
    return (seq, broker, broker_tz, demo, machine_tz, symbol, 0.00001, 5.0, recv, epoch, bid, ask, last, volume)


def test_clock_edges(spark):
    # Made-up quotes at a forward jump, a repeated hour and a New York morning.
    gap = int(dt.datetime(2015, 3, 29, 2, 30, tzinfo=dt.timezone.utc).timestamp())
    twice = int(dt.datetime(2015, 10, 25, 2, 30, tzinfo=dt.timezone.utc).timestamp())
    ny = int(dt.datetime(2015, 5, 8, 4, 0, tzinfo=dt.timezone.utc).timestamp())
    rows = [_quote(1, "Europe/Berlin", epoch=gap), _quote(2, "Europe/Berlin", epoch=twice),
            _quote(3, "America/New_York", epoch=ny, machine_tz="America/New_York",
                   recv=dt.datetime(2015, 5, 8, 4, 0, 0, 123456))]
    got = {r.seq: r for r in clean.normalize_clocks(spark.createDataFrame(rows, schemas.RAW_QUOTES)).collect()}
    assert got[1].broker_ts == dt.datetime(2015, 3, 29, 1, 30)
    assert got[2].broker_ts == dt.datetime(2015, 10, 25, 0, 30)
    assert got[3].broker_ts == dt.datetime(2015, 5, 8, 8, 0)
    assert got[3].recv_ts == dt.datetime(2015, 5, 8, 8, 0, 0, 123000)


def test_exact_half_rounding_matches_exact_decimals(spark):
    # Doubles spelled with a 5 right after the fifth decimal, so the exact binary value
    # decides the side; Python's Decimal of the double is the brute-force answer.
    from decimal import ROUND_HALF_UP
    values = [k / 100000 + 0.000005 for k in range(-3000, 3000, 7)]
    values += [v * 1000 for v in values[:200]] + [1.000005, 0.100005, 1.234565, 2.0000050000001]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(decimals.round_price("x")).collect()]
    want = [Decimal(v).quantize(Decimal("0.00001"), rounding=ROUND_HALF_UP) for v in values]
    assert got == want


def test_rejects_and_their_reasons(spark):
    # Made-up odd quotes: offset zones, null zone, NaN, infinity, overflow, huge volume, null last.
    rows = [_quote(1, "UTC+2"), _quote(2, None), _quote(3, machine_tz="GMT+2"),
            _quote(4, bid=float("nan")), _quote(5, ask=float("inf")), _quote(6, last=1e12),
            _quote(7, volume=10 ** 16), _quote(8, last=None), _quote(9, bid=0.0, ask=0.0),
            _quote(10, bid=1.2, ask=1.1), _quote(4, bid=float("nan"))]
    raw = spark.createDataFrame(rows, schemas.RAW_QUOTES)
    got = {r.seq: r.reason for r in clean.quarantine_quotes(raw).collect()}
    assert got == {1: "zone", 2: "zone", 3: "zone", 4: "price", 5: "price", 6: "price", 7: "volume"}
    prices = {r.seq: r for r in clean.cast_prices(raw).collect()}
    assert prices[8].ok and prices[8].last is None
    assert prices[9].ok and prices[10].ok
    assert not prices[4].ok and prices[4].bid is None
    assert len(prices) == 10


def test_repeats_compare_nan_and_null_as_equal(spark):
    # Made-up feed: NaN bid twice, null last twice, then A, B, A.
    rows = [_quote(1, bid=float("nan")), _quote(2, bid=float("nan")), _quote(3, last=None),
            _quote(4, last=None), _quote(5, bid=1.0), _quote(6, bid=2.0), _quote(7, bid=1.0)]
    kept = {r.seq for r in clean.drop_repeated_quotes(spark.createDataFrame(rows, schemas.RAW_QUOTES), 2).collect()}
    assert kept == {1, 3, 5, 6, 7}


def test_registration_is_idempotent(spark):
    seed = catalog.seed_catalog(spark)
    rows = [_quote(1, "Europe/London", broker="Kestrel", symbol="EURUSD"),
            _quote(2, "Europe/London", broker="Kestrel", symbol="EURUSD", demo=True),
            _quote(3, "Europe/London", broker="Kestrel ", symbol="GER30"),
            _quote(4, "UTC+2", broker="Lumen", symbol="EURUSD")]
    raw = spark.createDataFrame(rows, schemas.RAW_QUOTES)
    brokers = catalog.register_brokers(raw, seed["brokers"]).cache()
    assert brokers.count() == 4
    assert catalog.register_brokers(raw, brokers).count() == 4
    assert sorted(r.broker_id for r in brokers.collect()) == [1, 2, 3, 4]
    pairs = seed["pairs"].unionByName(catalog.new_pairs(raw, brokers, seed["pairs"])).cache()
    assert pairs.count() == 4
    assert catalog.new_pairs(raw, brokers, pairs).count() == 0
    scope = catalog.batch_pair_ids(raw, brokers, pairs)
    aliases, links = catalog.register_aliases(scope, pairs, seed["aliases"], seed["pair_aliases"])
    aliases, links = aliases.cache(), links.cache()
    names = {r.alias for r in aliases.collect()}
    assert {"EURUSD", "GER30"} <= names and len(names) == 9
    again_aliases, again_links = catalog.register_aliases(scope, pairs, aliases, links)
    assert again_aliases.count() == aliases.count() and again_links.count() == links.count() == 4


def test_cleaned_rows_are_not_shuffled_by_feed(spark):
    quotes = spark.createDataFrame([_quote(1), _quote(2, bid=1.05), _quote(3, symbol="T")], schemas.RAW_QUOTES)
    plan = clean.clean_quotes(quotes)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_code_of_a_row_with_several_prices_is_small_enough_to_compile(spark):
    quotes = clean.with_prices(spark.createDataFrame([_quote(1)], schemas.RAW_QUOTES)).select("bid", "ask", "last")
    code = spark._jvm.org.apache.spark.sql.execution.debug.package.codegenStringSeq(quotes._jdf.queryExecution().executedPlan())
    # The JVM leaves methods of more than 8,000 bytes interpreted.
    assert code.size() and all(code.apply(i)._3().maxMethodCodeSize() < 8000 for i in range(code.size()))


def test_rows_are_sorted_without_the_names_of_their_feed(spark, monkeypatch):
    quotes = spark.createDataFrame([_quote(1), _quote(2, bid=1.05), _quote(3, symbol="T", demo=None)], schemas.RAW_QUOTES)
    sorted_columns, number = [], sequence.flag_and_number

    def seen(rows, *args):
        sorted_columns.extend(rows.columns)
        return number(rows, *args)
    monkeypatch.setattr(sequence, "flag_and_number", seen)
    rows = clean.clean_quotes(quotes).select("seq", *schemas.FEED_COLUMNS, f"{sequence.FEED}.symbol").collect()
    assert sorted(map(tuple, rows)) == [(1, "B", "UTC", False, "S", "S"), (2, "B", "UTC", False, "S", "S"), (3, "B", "UTC", None, "T", "T")]
    assert sorted_columns and not set(schemas.FEED_COLUMNS) & set(sorted_columns)


def test_ticks_are_worked_out_once_before_collisions_are_looked_for(spark):
    seed = catalog.seed_catalog(spark)
    quotes = spark.createDataFrame([_quote(1), _quote(2, bid=1.05)], schemas.RAW_QUOTES)
    brokers = catalog.register_brokers(quotes, seed["brokers"])
    pairs = catalog.register_pairs(quotes, seed["brokers"], seed["pairs"])
    ticks = ingest.ticks_from_clean(ingest.clean_batch(quotes), brokers, pairs, spark.createDataFrame([], schemas.TICKS))
    assert ingest.OK not in ticks._jdf.queryExecution().executedPlan().toString()
    assert ticks.count() == 2
