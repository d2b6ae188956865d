"""The tick store: one folder holding one Parquet table per name.

A table is either a single file ``<store>/<name>.parquet`` or a folder
``<store>/<name>/``; a versioned store (see ``versions``) is read at its latest
version.  The tick table written by the jobs here is partitioned by
``broker_date`` (the UTC date of ``broker_ts``), so range scans on broker time
prune whole dates; readers keep that column when present so that range
filters can use it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.sources.versions import VersionedStore

TICK_PARTITION = "broker_date"


def table_path(store: str, name: str) -> str:
    return f"{store.rstrip('/')}/{name}"


def _read_any(spark: SparkSession, store: str, name: str, schema) -> DataFrame:
    base = store.rstrip("/")
    try:
        return spark.read.schema(schema).parquet(f"{base}/{name}.parquet")
    except AnalysisException:
        if VersionedStore.exists(spark, base):
            return VersionedStore(spark, base).read(name)
        return spark.read.schema(schema).parquet(f"{base}/{name}")


def open_store(spark: SparkSession, store: str, new: str) -> VersionedStore:
    """The versioned store in a folder, or one at ``new`` that starts from the folder's table files."""
    if VersionedStore.exists(spark, store):
        return VersionedStore(spark, store)
    files = {}
    for name in schemas.STORE_TABLES:
        path = f"{store.rstrip('/')}/{name}"
        files[name] = path if read_existing(spark, f"{path}.parquet", schemas.TABLES[name]) is None else f"{path}.parquet"
    return VersionedStore.start(spark, new, files)


def read_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """Read one store table with its explicit schema.

    For the tick table the partition column ``broker_date`` is kept when the
    table is date-partitioned; all other extra columns are dropped.
    """
    schema = schemas.TABLES[name]
    df = _read_any(spark, store, name, schema)
    cols = [f.name for f in schema.fields]
    if name == "ticks" and TICK_PARTITION in df.columns:
        cols = cols + [TICK_PARTITION]
    return df.select(*cols)


def with_broker_date(ticks: DataFrame) -> DataFrame:
    """Add the partition column derived from broker time, if missing."""
    if TICK_PARTITION in ticks.columns:
        return ticks
    return ticks.withColumn(TICK_PARTITION, F.to_date("broker_ts"))


def broker_time_filter(ticks: DataFrame, a=None, b=None, *, b_inclusive=True):
    """Keep ticks with broker_ts in [a, b] (or [a, b) when not inclusive).

    Adds the matching ``broker_date`` predicate when the table is
    date-partitioned, so the scan skips whole dates.
    """
    cond = F.lit(True)
    if a is not None:
        cond = cond & (F.col("broker_ts") >= F.lit(a).cast("timestamp"))
        if TICK_PARTITION in ticks.columns:
            cond = cond & (F.col(TICK_PARTITION) >= F.to_date(F.lit(a).cast("timestamp")))
    if b is not None:
        hi = F.lit(b).cast("timestamp")
        cond = cond & ((F.col("broker_ts") <= hi) if b_inclusive else (F.col("broker_ts") < hi))
        if TICK_PARTITION in ticks.columns:
            cond = cond & (F.col(TICK_PARTITION) <= F.to_date(hi))
    return ticks.filter(cond)


def write_table(df: DataFrame, store: str, name: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Write one store table; returns its path."""
    path = table_path(store, name)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_existing(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet files in a folder, or None if there are none yet; any other failure is raised."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def create_store(spark: SparkSession, store: str) -> dict[str, str]:
    """Create the seven market tables empty; each column keeps its comment."""
    made = {}
    for name in schemas.STORE_TABLES:
        df = spark.createDataFrame([], schemas.described(name))
        if name == "ticks":
            df = df.withColumn(TICK_PARTITION, F.to_date("broker_ts"))
            made[name] = write_table(df, store, name, partition_by=[TICK_PARTITION])
        else:
            made[name] = write_table(df, store, name)
    return made
