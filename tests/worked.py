"""A made-up feed of eleven quotes with repeats, ties, a bad tick and a clock step back.

Times are offsets from 2015-05-08 08:00:00 UTC; both zones are UTC.
"""

import datetime as dt

from pyspark.sql import functions as F

from tickframe import schemas

BASE = dt.datetime(2015, 5, 8, 8, 0, 0)
EPOCH = 1431072000

# seq, receive ms, broker s, bid, ask, volume
ROWS = [
    (1, 1214, 1, 100, 102, 1),
    (2, 1300, 1, 100, 102, 1),
    (3, 30500, 30, 105, 107, 2),
    (4, 30500, 30, 95, 108, 3),
    (5, 60100, 60, 101, 103, 1),
    (6, 60200, 58, 90, 92, 4),
    (7, 60300, 59, 98, 99, 1),
    (8, 61000, 61, 102, 104, 2),
    (9, 61000, 61, 103, 105, 1),
    (10, 60900, 61, 104, 106, 1),
    (11, 185000, 185, 110, 112, 5),
]
TICK_NO = {1: 0, 3: 0, 4: 1, 5: 0, 6: 0, 7: 0, 8: 0, 9: 1, 10: 2, 11: 0}
BAD = {6}


def raw_quotes(spark, broker="Testbroker", symbol="EURUSD"):
    rows = [(seq, broker, "UTC", False, "UTC", symbol, 0.00001, 5.0,
             BASE + dt.timedelta(milliseconds=ms), EPOCH + s, float(bid), float(ask), 0.0, vol)
            for seq, ms, s, bid, ask, vol in ROWS]
    return spark.createDataFrame(rows, schemas.RAW_QUOTES)


def ticks(spark, pair_id=2):
    rows = []
    for seq, ms, s, bid, ask, vol in ROWS:
        if seq not in TICK_NO:
            continue
        rows.append((pair_id, BASE + dt.timedelta(milliseconds=ms), TICK_NO[seq],
                     BASE + dt.timedelta(seconds=s), seq in BAD, bid, ask, 0, vol))
    df = spark.createDataFrame(rows, "pair_id int, recv_ts timestamp_ntz, tick_no int, broker_ts timestamp_ntz, "
                                     "is_bad boolean, bid int, ask int, last int, volume int")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.TICKS.fields])


def timeframes(spark, pair_id=2):
    return spark.createDataFrame([(1, pair_id, 60, "M1", BASE), (2, pair_id, 300, "M5", BASE)],
                                 schemas.TIMEFRAMES)
