"""Explicit schemas of the tick store and its inputs.

Nothing is inferred: every table is read with one of these schemas.
``TIMESTAMP`` columns are instants (UTC session zone); ``TIMESTAMP_NTZ``
columns are wall-clock times whose zone is given by another column.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

PRICE = T.DecimalType(15, 5)
VOLUME = T.DecimalType(15, 0)
TRADE_PRICE = T.DecimalType(19, 5)
LOT = T.DecimalType(5, 4)


_SIMPLE = {"INT": T.IntegerType(), "BIGINT": T.LongType(), "STRING": T.StringType(),
           "BOOLEAN": T.BooleanType(), "DOUBLE": T.DoubleType(), "TIMESTAMP": T.TimestampType(),
           "TIMESTAMP_NTZ": T.TimestampNTZType(), "DATE": T.DateType()}


def _type(name: str) -> T.DataType:
    name = name.strip().upper()
    if name.startswith("DECIMAL("):
        precision, scale = name[len("DECIMAL("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE[name]


def _schema(ddl: str) -> T.StructType:
    """A flat schema from ``name TYPE, ...`` (no session needed)."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl):
        name, kind = part.strip().split(None, 1)
        fields.append(T.StructField(name, _type(kind), True))
    return T.StructType(fields)


RAW_QUOTES = _schema(
    "seq BIGINT, broker_name STRING, broker_tz STRING, is_demo BOOLEAN, "
    "machine_tz STRING, symbol STRING, point DOUBLE, digits DOUBLE, "
    "recv_local TIMESTAMP_NTZ, broker_epoch BIGINT, bid DOUBLE, ask DOUBLE, "
    "last DOUBLE, volume BIGINT")

BROKERS = _schema(
    "broker_id INT, broker_name STRING, broker_tz STRING, is_demo BOOLEAN, "
    "created_at TIMESTAMP")

PAIRS = _schema(
    "pair_id INT, broker_id INT, symbol STRING, point DECIMAL(15,5), "
    "digits DECIMAL(15,5), created_at TIMESTAMP")

ALIASES = _schema("alias_id INT, alias STRING, created_at TIMESTAMP")

PAIR_ALIASES = _schema("pair_id INT, alias_id INT")

TICKS = _schema(
    "pair_id INT, recv_ts TIMESTAMP, tick_no INT, broker_ts TIMESTAMP, "
    "is_bad BOOLEAN, bid DECIMAL(15,5), ask DECIMAL(15,5), last DECIMAL(15,5), "
    "volume DECIMAL(15,0)")

TIMEFRAMES = _schema(
    "timeframe_id INT, pair_id INT, seconds INT, name STRING, created_at TIMESTAMP")

CANDLES = _schema(
    "timeframe_id INT, bucket_start TIMESTAMP, open_bid DECIMAL(15,5), "
    "open_ask DECIMAL(15,5), high_bid DECIMAL(15,5), high_ask DECIMAL(15,5), "
    "low_bid DECIMAL(15,5), low_ask DECIMAL(15,5), close_bid DECIMAL(15,5), "
    "close_ask DECIMAL(15,5), trade_volume DECIMAL(15,0), tick_volume DECIMAL(15,0)")

TRADE_TYPES = _schema("trade_type INT, code STRING, description STRING")

TRADE_ROWS = _schema(
    "ticket_id BIGINT, trade_type INT, open_time TIMESTAMP_NTZ, "
    "expiration_time TIMESTAMP_NTZ, close_time TIMESTAMP_NTZ, lot_size DOUBLE, "
    "open_price DOUBLE, close_price DOUBLE, sl_price DOUBLE, tp_price DOUBLE")

TRADES = _schema(
    "ticket_id BIGINT, trade_type INT, open_time TIMESTAMP_NTZ, "
    "expiration_time TIMESTAMP_NTZ, lot_size DECIMAL(5,4), close_time TIMESTAMP_NTZ, "
    "open_price DECIMAL(19,5), close_price DECIMAL(19,5), sl_price DECIMAL(19,5), "
    "tp_price DECIMAL(19,5)")

SCALE_LINKS = _schema("kind STRING, orig_ticket_id BIGINT, linked_ticket_id BIGINT")

TRADING_HOURS = _schema(
    "hours_id BIGINT, symbol STRING, zone STRING, weekday INT, opens INT, closes INT")

ARCHIVE_LINES = _schema("file_name STRING, line_no INT, line STRING")

TABLES: dict[str, T.StructType] = {
    "raw_quotes": RAW_QUOTES,
    "brokers": BROKERS,
    "pairs": PAIRS,
    "aliases": ALIASES,
    "pair_aliases": PAIR_ALIASES,
    "ticks": TICKS,
    "timeframes": TIMEFRAMES,
    "candles": CANDLES,
    "trade_types": TRADE_TYPES,
    "trade_rows": TRADE_ROWS,
    "scale_links": SCALE_LINKS,
    "trading_hours": TRADING_HOURS,
    "archive_lines": ARCHIVE_LINES,
}

# The seven market tables of the store, parents before children.
STORE_TABLES = ("brokers", "pairs", "aliases", "pair_aliases", "ticks",
                "timeframes", "candles")

# Column comments of the market tables, kept as field metadata.
COMMENTS = {
    "brokers": "One trading account kind at one company; live and demo differ",
    "pairs": "One instrument at one broker, i.e. one quote feed",
    "aliases": "Instrument names shared across brokers",
    "pair_aliases": "Links a pair to its alias names",
    "ticks": "Keyed bid/ask quotes with broker and receive clocks",
    "timeframes": "Candle lengths in seconds configured per pair",
    "candles": "Stored open/high/low/close candles per timeframe",
}

# What each column of the market tables holds.
COLUMN_COMMENTS = {
    "brokers": {
        "broker_id": "Key", "broker_name": "Company name as its terminal gives it", "broker_tz": "IANA zone of the broker's clock",
        "is_demo": "Whether the account is a demo account", "created_at": "When the broker was registered"},
    "pairs": {
        "pair_id": "Key", "broker_id": "Broker that quotes the instrument", "symbol": "The broker's name for the instrument",
        "point": "Smallest price step when first seen", "digits": "Decimal places of prices when first seen",
        "created_at": "When the pair was registered"},
    "aliases": {"alias_id": "Key", "alias": "Name of an instrument shared by brokers", "created_at": "When the name was added"},
    "pair_aliases": {"pair_id": "Pair that has the name", "alias_id": "The name"},
    "ticks": {
        "pair_id": "Feed of the quote", "recv_ts": "When the collector received it, in milliseconds",
        "tick_no": "Number among quotes of one feed and receive time", "broker_ts": "Time that the broker gave, in seconds",
        "is_bad": "Whether the broker's clock had gone back", "bid": "Price at which the broker buys",
        "ask": "Price at which the broker sells", "last": "Price of the last deal, if the broker tells it", "volume": "Volume of the last deal"},
    "timeframes": {
        "timeframe_id": "Key", "pair_id": "Pair that has candles of this length", "seconds": "Length of a candle",
        "name": "Usual name of the length", "created_at": "When the length was added"},
    "candles": {
        "timeframe_id": "Pair and length of the candle", "bucket_start": "Broker time at which it starts",
        **{f"{what}_{side}": f"{text} {side}" for side in ("bid", "ask")
           for what, text in (("open", "First"), ("high", "Highest"), ("low", "Lowest"), ("close", "Last"))},
        "trade_volume": "Sum of volumes", "tick_volume": "Number of ticks"},
}

# The typed trade ledger, and what a store keeps about its own upkeep.
TABLES |= {
    "trades": TRADES,
    "scale_ins": _schema("orig_ticket_id BIGINT, scalein_ticket_id BIGINT"),
    "scale_outs": _schema("orig_ticket_id BIGINT, scaleout_ticket_id BIGINT"),
    "base_candles": _schema(
        "pair_id INT, base_start TIMESTAMP, first_ord DECIMAL(38,0), last_ord DECIMAL(38,0), open_bid DECIMAL(15,5), open_ask DECIMAL(15,5), "
        "high_bid DECIMAL(15,5), high_ask DECIMAL(15,5), low_bid DECIMAL(15,5), low_ask DECIMAL(15,5), close_bid DECIMAL(15,5), "
        "close_ask DECIMAL(15,5), vol DECIMAL(25,0), n BIGINT, touched BOOLEAN"),
    "archive_rejects": _schema("file_name STRING, line_no INT, line STRING, reason STRING"),
    "quarantine": _schema("seq BIGINT, broker_name STRING, symbol STRING, reason STRING"),
    "purge_log": _schema("cutoff TIMESTAMP, purged_at TIMESTAMP"),
    "feed_state": T.StructType([
        T.StructField("_feed", _schema("broker_name STRING, broker_tz STRING, is_demo BOOLEAN, symbol STRING")),
        T.StructField("last_raw", _schema("broker_epoch BIGINT, bid DOUBLE, ask DOUBLE, last DOUBLE, volume BIGINT")),
        *_schema("last_seq BIGINT, last_epoch BIGINT, high_mark BIGINT, last_tick INT").fields]),
}
COMMENTS |= {"trade_types": "Order types", "trades": "One order or deal per ticket", "scale_ins": "Tickets that add to an earlier one",
             "scale_outs": "Tickets that partly close an earlier one", "base_candles": "Short candles of the whole history, to be merged into longer ones",
             "archive_rejects": "Archive lines that hold no tick", "quarantine": "Quotes that could not become ticks, with the reason", "purge_log": "Cutoffs of all purges",
             "feed_state": "Where the next ingest continues each feed"}


def described(name: str) -> T.StructType:
    """The schema of a table with its column comments."""
    notes = COLUMN_COMMENTS.get(name, {})
    return T.StructType([T.StructField(f.name, f.dataType, f.nullable, {"comment": notes[f.name]} if f.name in notes else {})
                         for f in TABLES[name].fields])


TICK_COLUMNS = [f.name for f in TICKS.fields]
OHLC_COLUMNS = ["open_bid", "open_ask", "high_bid", "high_ask", "low_bid",
                "low_ask", "close_bid", "close_ask"]
CANDLE_COLUMNS = [f.name for f in CANDLES.fields]
FEED_COLUMNS = ["broker_name", "broker_tz", "is_demo", "symbol"]
BROKER_KEY = ["broker_name", "broker_tz", "is_demo"]

TEMPLATE_BROKER_ID = 1
TEMPLATE_BROKER_NAME = "Dummybroker"
TEMPLATE_PAIR_ID = 1
