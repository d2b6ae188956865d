"""Tick archives: compressed CSV files per broker and symbol, and their import.

Archive files use the store's old column names and PostgreSQL's CSV style:
instants with a zone offset (``2026-01-05 02:32:14.13+01``), flags ``t`` and
``f``, an empty field for a null, and a final ``\\.`` end marker line.

Import reads archive *text* (one row per line, with file name and line
number), so a cut-off file or a stray line is rejected line by line with its
file name and line number instead of failing the read or turning into
nulls.  Each line is checked against strict patterns before it is cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe import schemas

# Archive header names, in file order, and the tick column each one holds.
ARCHIVE_COLUMNS = [
    ("pair_id", "pair_id"),
    ("loctimestamp", "recv_ts"),
    ("tick_cnt", "tick_no"),
    ("ttimestamp", "broker_ts"),
    ("isbadtick", "is_bad"),
    ("dbid", "bid"),
    ("dask", "ask"),
    ("dlast", "last"),
    ("dvolume", "volume"),
]
END_MARKER = "\\."

_TS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?[+-]\d{2}(:?\d{2})?$"
_INT = r"^-?\d+$"
_NUM = r"^-?\d+(\.\d+)?$"
_FLAG = r"^[tf]$"

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSx"


def archive_text_columns(ticks: DataFrame) -> list:
    """The tick columns rendered as archive text, named with the old names."""
    def num(c):
        return F.col(c).cast("string")
    rendered = {
        "pair_id": F.col("pair_id").cast("string"),
        "recv_ts": F.date_format("recv_ts", TIME_FORMAT),
        "tick_no": F.col("tick_no").cast("string"),
        "broker_ts": F.date_format("broker_ts", TIME_FORMAT),
        "is_bad": F.when(F.col("is_bad"), "t").otherwise("f"),
        "bid": num("bid"), "ask": num("ask"), "last": num("last"), "volume": num("volume"),
    }
    return [rendered[tick].alias(old) for old, tick in ARCHIVE_COLUMNS]


def archive_rows(old: DataFrame) -> DataFrame:
    """Archive text of ticks that have their ``broker_id`` and ``symbol``, laid out as files.

    Range partitioning keeps each output file a contiguous stretch of one
    feed and splits a hot feed over many tasks (hash partitioning on the
    folder columns would send a whole feed to one task).  It looks at all rows
    first to find the ranges, so text is made from them only afterwards.
    """
    return (old.select(*schemas.TICK_COLUMNS, "broker_id", "symbol")
            .repartitionByRange("broker_id", "symbol", "recv_ts")
            .select(*archive_text_columns(old), "broker_id", "symbol"))


def export_archive(ticks: DataFrame, pairs: DataFrame, cutoff, path: str) -> DataFrame:
    """Write ticks with broker_ts before ``cutoff`` as gzip CSV, one folder per
    broker id and symbol.  Returns per-pair row counts of what was written.

    Times are written in UTC with milliseconds, so import gives the ticks back
    exactly.  Folders are Spark partitions ``broker_id=<id>/symbol=<symbol>``.
    """
    old = (ticks.filter(F.col("broker_ts") < F.lit(cutoff).cast("timestamp"))
           .join(pairs.select("pair_id", "broker_id", "symbol"), "pair_id"))
    (archive_rows(old).write.mode("overwrite").partitionBy("broker_id", "symbol")
     .option("header", True).option("compression", "gzip").option("nullValue", "")
     .csv(path))
    return (old.groupBy("broker_id", "pair_id", "symbol")
            .agg(F.count(F.lit(1)).alias("row_count")))


def _validated(fields: DataFrame) -> DataFrame:
    """Check and cast a ``_map`` of old column name to text; adds ``_ok``."""
    m = F.col("_map")
    patterns = {"pair_id": _INT, "loctimestamp": _TS, "tick_cnt": _INT, "ttimestamp": _TS,
                "isbadtick": _FLAG, "dbid": _NUM, "dask": _NUM, "dvolume": _INT}
    ok = m.isNotNull()
    for name, pat in patterns.items():
        ok = ok & F.coalesce(m[name].rlike(pat), F.lit(False))
    last_empty = F.coalesce(m["dlast"], F.lit("")) == ""
    ok = ok & (last_empty | F.coalesce(m["dlast"].rlike(_NUM), F.lit(False)))
    typed = fields.select(
        "file_name", "line_no", "line",
        m["pair_id"].try_cast("int").alias("pair_id"),
        m["loctimestamp"].try_cast("timestamp").alias("recv_ts"),
        m["tick_cnt"].try_cast("int").alias("tick_no"),
        m["ttimestamp"].try_cast("timestamp").alias("broker_ts"),
        (m["isbadtick"] == "t").alias("is_bad"),
        m["dbid"].try_cast(schemas.PRICE).alias("bid"),
        m["dask"].try_cast(schemas.PRICE).alias("ask"),
        F.when(~last_empty, m["dlast"].try_cast(schemas.PRICE)).alias("last"),
        m["dvolume"].try_cast(schemas.VOLUME).alias("volume"),
        ok.alias("_ok"), last_empty.alias("_last_empty"))
    cast_ok = F.col("_last_empty") | F.col("last").isNotNull()
    for c in ["pair_id", "recv_ts", "tick_no", "broker_ts", "bid", "ask", "volume"]:
        cast_ok = cast_ok & F.col(c).isNotNull()
    return typed.withColumn("_ok", F.coalesce(F.col("_ok") & cast_ok, F.lit(False))).drop("_last_empty")


def _split_lines(lines: DataFrame) -> DataFrame:
    """Archive text lines of many files: split each by its own file's header."""
    headers = (lines.filter(F.col("line_no") == 1)
               .select("file_name", F.split(F.trim("line"), ",").alias("_names")))
    body = lines.filter((F.col("line_no") > 1) & (F.col("line") != END_MARKER)
                        & (F.trim("line") != ""))
    joined = body.join(headers, "file_name", "left").withColumn(
        "_fields", F.split(F.regexp_replace("line", "\r$", ""), ",", -1))
    shaped = (F.col("_names").isNotNull()
              & (F.size("_fields") == F.size("_names"))
              & (F.size("_names") == len(ARCHIVE_COLUMNS)))
    return joined.withColumn("_map", F.when(shaped, F.map_from_arrays("_names", "_fields")))


def _result(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    ticks = (parsed.filter("_ok").select(*schemas.TICK_COLUMNS)
             .dropDuplicates(["pair_id", "recv_ts", "tick_no"]))
    rejects = (parsed.filter(~F.col("_ok"))
               .select("file_name", "line_no", "line", F.lit("unparsable line").alias("reason")))
    return ticks, rejects


def import_archive(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Archive text lines (file_name, line_no, line) to ticks.

    Line 1 of each file is its header.  The end marker and empty lines are
    skipped; a line whose field count or values do not parse is rejected.
    Returns (ticks, rejects): ticks have the nine tick columns, one row per
    key (a tick may appear in more than one file); rejects carry file_name,
    line_no, line and a reason.
    """
    return _result(_validated(_split_lines(lines)))


def import_archive_via(spark, lines: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """``import_archive`` that parses every line once into ``<work>/parsed``.

    Filtering the parsed lines straight away would let the optimizer copy
    the whole parse into the filter for each field it checks; writing the
    parsed lines first keeps it to one parse per line, and both the ticks
    and the rejects are then read from that table.
    """
    parsed = _validated(_split_lines(lines))
    path = f"{work.rstrip('/')}/parsed"
    parsed.write.mode("overwrite").parquet(path)
    return _result(spark.read.schema(parsed.schema).parquet(path))


def read_archive(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """Read archive files written by ``export_archive`` back into ticks.

    The CSV reader takes every field as text (a typed read would turn ``t``
    and ``f`` into nulls); the same checks and casts as ``import_archive``
    then apply.
    """
    names = [old for old, _ in ARCHIVE_COLUMNS]
    schema = ", ".join(f"{n} STRING" for n in names)
    raw = (spark.read.option("header", True).option("mode", "PERMISSIVE")
           .schema(schema).csv(path)
           .withColumn("file_name", F.input_file_name())
           .withColumn("line_no", F.lit(None).cast("int"))
           .withColumn("line", F.concat_ws(",", *[F.coalesce(F.col(n), F.lit("")) for n in names])))
    mapped = raw.withColumn("_map", F.create_map(*[x for n in names for x in (F.lit(n), F.col(n))]))
    return _result(_validated(mapped))


def export_broker_list(brokers: DataFrame, path: str | None = None) -> DataFrame:
    """Broker id, a tab and the double-quoted name as stored, one line per broker."""
    lines = brokers.select(
        "broker_id",
        F.concat(F.col("broker_id").cast("string"), F.lit("\t\""), F.col("broker_name"),
                 F.lit("\"")).alias("line"))
    if path is not None:
        lines.select("line").coalesce(1).write.mode("overwrite").text(path)
    return lines
