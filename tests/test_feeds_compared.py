"""Arbitrage, silence, clocks and positions on small made-up rows, against direct computations."""

import datetime as dt
import random
from fractions import Fraction
from zoneinfo import ZoneInfo

from tickframe.operators.arbitrage import arbitrage_windows
from tickframe.operators.clocks import clock_drift
from tickframe.operators.lags import feed_lags
from tickframe.operators.ledger import cascade, trade_positions
from tickframe.operators.sessions import session_gaps

import pytest

START = dt.datetime(2026, 3, 6, 12)
TICKS = "pair_id int, recv_ts timestamp, tick_no int, broker_ts timestamp, is_bad boolean, bid decimal(15,5), ask decimal(15,5), last decimal(15,5), volume decimal(15,0)"


def tick(pair, millis, bid=1, ask=2, no=0, broker=None, bad=False):
    at = START + dt.timedelta(milliseconds=millis)
    return pair, at, no, broker or at.replace(microsecond=0), bad, bid, ask, None, 0


def table(spark, rows):
    from decimal import Decimal
    return spark.createDataFrame([tuple(Decimal(str(v)) if k in (5, 6, 8) else v for k, v in enumerate(r)) for r in rows], TICKS)


def test_arbitrage_windows_equal_a_scan_of_every_second(spark):
    rng = random.Random(6)
    rows = [tick(p, 1000 * s, b, b + rng.randrange(4), no) for p in (1, 2, 3, 4) for s in sorted(rng.sample(range(300), 60))
            for no in range(rng.choice((1, 1, 2))) for b in [rng.choice((0, 5, 6, 7, 8, 9))]]
    pairs = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, 3)], "pair_id int, broker_id int")
    aliases = spark.createDataFrame([(1, "GOLD"), (2, "GOLD")], "alias_id int, alias string")
    links = spark.createDataFrame([(1, 1), (2, 1), (2, 2), (3, 2), (4, 2)], "pair_id int, alias_id int")
    quotes = {}
    for p, at, _, _, _, bid, ask, _, _ in rows:
        second = round((at - START).total_seconds())
        for s in range(second, second + 20):  # later ticks come later and win
            quotes[p, s] = (bid, ask) if bid > 0 and ask > 0 else None
        for s in range(second + 20, 400):
            quotes.pop((p, s), None)
    wanted, brokers = set(), {1: 1, 2: 2, 3: 3, 4: 3}
    for b in brokers:
        for s in brokers:
            window = None
            for t in range(400):
                mine, other = quotes.get((b, t)), quotes.get((s, t))
                gap = other[0] - mine[1] if brokers[b] != brokers[s] and mine and other else 0
                if gap > 0:
                    window = (window[0], max(gap, window[1])) if window else (t, gap)
                elif window:
                    wanted.add((b, s, window[0], t, window[1]))
                    window = None
    found = arbitrage_windows(table(spark, rows), pairs, links, aliases, max_age=20).collect()
    assert {(r.buy_pair_id, r.sell_pair_id, (r.start_ts - START).total_seconds(), (r.end_ts - START).total_seconds(), r.max_gap) for r in found} == wanted
    assert len(found) == len(wanted) > 20
    assert arbitrage_windows(table(spark, []), pairs, links, aliases).count() == 0


def test_silence_counts_open_time_across_clock_changes(spark):
    # New York changes its clocks on 8 March, Berlin on 29 March 2026; hours overlap, touch, repeat and are unusable.
    hours = [("A", "America/New_York", d, 0, 1440) for d in (7, 1)] + [("A", "America/New_York", 7, 100, 200)]
    hours += [("B", "Europe/Berlin", 7, 60, 240), ("B", "Europe/Berlin", 7, 240, 300), ("B", "UTC+2", 7, 0, 1440), ("B", "Europe/Berlin", 8, 0, 1440), ("a", "UTC", 3, 0, 1440)]
    hours = spark.createDataFrame([(k, *h) for k, h in enumerate(hours)], "hours_id long, symbol string, zone string, weekday int, opens int, closes int")
    pairs = spark.createDataFrame([(1, "A"), (2, "B"), (3, "none")], "pair_id int, symbol string")
    ends = [dt.datetime(2026, 3, 6), dt.datetime(2026, 3, 12), dt.datetime(2026, 3, 27), dt.datetime(2026, 3, 30)]
    rows = [(p, at, 0, at, False, 1, 1, None, 0) for p in (1, 2, 3) for at in ends]
    found = {(r.pair_id, r.gap_start): r.open_ms / 3_600_000 for r in session_gaps(table(spark, rows), pairs, hours).collect()}
    # Sunday and Monday in New York: 23 + 24 hours on the day of the change, later 48; 30 March ends Monday early.
    monday = dt.datetime(2026, 3, 30, tzinfo=ZoneInfo("America/New_York")).astimezone(dt.timezone.utc).replace(tzinfo=None)
    sunday = dt.datetime(2026, 3, 29, tzinfo=ZoneInfo("America/New_York")).astimezone(dt.timezone.utc).replace(tzinfo=None)
    assert monday > ends[3]
    assert found == {(1, ends[0]): 47, (1, ends[1]): 96, (1, ends[2]): (ends[3] - sunday).total_seconds() / 3600,
                     (2, ends[0]): 4, (2, ends[1]): 8, (2, ends[2]): 3}


def test_clock_line_is_the_highest_below_all_ticks(spark):
    rng, rows = random.Random(1), []
    for k in range(400):  # two days; the clock starts 1.5 s late and loses 200 ms a day
        at = k * 432_000 + rng.randrange(9000)
        clock = START + dt.timedelta(milliseconds=at - 1500 - at * 200 // 86_400_000 - int(rng.expovariate(1 / 80)))
        rows.append(tick(1, at, broker=clock.replace(microsecond=0)))
    rows += [tick(1, 5000, broker=START + dt.timedelta(days=9), bad=True), tick(2, 0), tick(2, 0, no=1), tick(3, 7, bad=True)]
    found = {r.pair_id: r for r in clock_drift(table(spark, rows)).collect()}
    points = [(round((r[1] - START).total_seconds() * 1000), round((r[1] - r[3]).total_seconds() * 1000)) for r in rows if r[0] == 1 and not r[4]]
    middle = Fraction(sum(x for x, _ in points), len(points))
    lines = [(Fraction(d - b, c - a), a, b) for a, b in points for c, d in points if a < middle < c]
    slope, x, y = min(lines, key=lambda s: s[2] + s[0] * (middle - s[1]))  # the lowest chord over the mean time
    first = min(points)[0]
    assert set(found) == {1, 2}
    assert abs(found[1].offset_ms - float(y + slope * (first - x))) < 1e-6
    assert abs(found[1].drift_ms_per_day - float(slope * 86_400_000)) < 1e-6
    assert abs(found[1].network_ms - float(Fraction(sum(d for _, d in points), len(points)) - y - slope * (middle - x))) < 1e-6
    assert 0 <= found[1].drift_ms_per_day - 200 < 700 and (found[2].offset_ms, found[2].drift_ms_per_day, found[2].network_ms) == (0, 0, 0)


def test_a_trailing_feed_is_found_whatever_the_blocks(spark):
    rng, price, rows = random.Random(3), 100_000, []
    for k in range(300):  # the second broker repeats the first one's price 300 ms later, the third is still
        price += rng.randrange(-50, 51)
        at = k * 1700 + rng.randrange(900)
        rows += [tick(1, at, price / 1000), tick(2, at + 300, price / 1000), tick(3, at, 7), tick(1, at + 5, 0)]
    rows += [tick(1, 9_000_000, price / 1000 + 0.02), tick(2, 30_000_000, price / 1000 - 0.01), tick(4, 0, 5)]  # long silences, and a feed without moves
    pairs = spark.createDataFrame([(p, p) for p in (1, 2, 3, 4)] + [(5, 1)], "pair_id int, broker_id int")
    aliases = spark.createDataFrame([(1, "GOLD")], "alias_id int, alias string")
    links = spark.createDataFrame([(p, 1) for p in (1, 2, 3, 4, 5)], "pair_id int, alias_id int")
    prices = {p: sorted({r[1]: round(r[5] * 100_000) for r in rows if r[0] == p and r[5] > 0}.items()) for p in (1, 2)}
    moves = {p: [((a - START) / dt.timedelta(milliseconds=1), (b - START) / dt.timedelta(milliseconds=1), y - x) for (a, x), (b, y) in zip(v, v[1:])] for p, v in prices.items()}
    sums = {lag: sum(c * d for a, b, c in moves[1] for s, e, d in moves[2] if s < b + lag and e > a + lag) for lag in range(-1000, 1001, 100)}
    scale = (sum(m[2] ** 2 for m in moves[1]) * sum(m[2] ** 2 for m in moves[2])) ** 0.5
    for width in (3_600_000_000, 1_000_000):
        found = {(r.pair_id, r.other_pair_id): r for r in feed_lags(table(spark, rows), pairs, links, aliases, max_lag=1000, width=width).collect()}
        assert set(found) == {(1, 2), (1, 3), (2, 3)}
        assert found[1, 2].lag_ms == 300 == max(sums, key=sums.get) and abs(found[1, 2].correlation - sums[300] / scale) < 1e-12
        assert (found[1, 3].lag_ms, found[1, 3].correlation) == (0, None)


def test_a_long_chain_is_one_position(spark):
    n = 10_000
    trades = spark.range(n).selectExpr("id ticket_id", "cast(0.01 as decimal(5,4)) lot_size", "timestamp_ntz'2026-01-01' open_time",
                                       "if(id = 5, null, timestamp_ntz'2026-01-02') close_time").unionByName(
        spark.sql("select 20000L ticket_id, cast(1 as decimal(5,4)) lot_size, timestamp_ntz'2026-01-01' open_time, timestamp_ntz'2026-01-03' close_time"))
    links = spark.range(n - 1).selectExpr("'in' kind", "id orig_ticket_id", "id + 1 linked_ticket_id").unionByName(
        spark.sql("select 'out' kind, 20000L orig_ticket_id, 20000L linked_ticket_id"))
    found = {r.position_id: r for r in trade_positions(trades, links).collect()}
    assert set(found) == {0, 20000}
    assert (found[0].tickets, float(found[0].lots), found[0].closed) == (n, 100.0, None)
    assert found[20000].closed == dt.datetime(2026, 1, 3)


def test_ledger_changes_follow_references_or_fail_whole(spark):
    ledger = {"trade_types": spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "trade_type int, code string"),
              "trades": spark.createDataFrame([(10, 1), (11, 2), (12, 3), (13, None)], "ticket_id long, trade_type int"),
              "scale_ins": spark.createDataFrame([(10, 12), (11, 10), (99, 1)], "orig_ticket_id long, scalein_ticket_id long"),
              "scale_outs": spark.createDataFrame([(12, 10)], "orig_ticket_id long, scaleout_ticket_id long")}
    changed, counts = cascade(spark, ledger, "trade_types", {1: None, 2: 20, 3: 3, 7: 8})
    assert {tuple(r) for r in counts.collect()} == {("trade_types", 1, 1), ("trades", 1, 1), ("scale_ins", 1, 0), ("scale_outs", 0, 0)}
    assert {tuple(r) for r in changed["trades"].collect()} == {(11, 20), (12, 3), (13, None)}
    changed, counts = cascade(spark, ledger, "trades", {10: 11, 11: 10, 12: None})
    assert {tuple(r) for r in changed["scale_ins"].collect()} == {(11, 12), (10, 10), (99, 1)}
    assert {tuple(r) for r in counts.collect()} == {("trade_types", 0, 0), ("trades", 1, 2), ("scale_ins", 0, 2), ("scale_outs", 1, 0)}
    with pytest.raises(ValueError, match="share a key"):
        cascade(spark, ledger, "trade_types", {1: 2})
