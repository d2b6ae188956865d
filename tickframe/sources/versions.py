"""A store that changes as a whole: versions of its tables, switched in one step.

A versioned store is a folder with a log and a ``data`` folder.  The log names, for every table of every
version, the folders that hold its rows.  Changes write new folders first; nothing is edited in place.
One new log file then makes them all visible together, so a reader sees either the version before or the
one after, and a run that fails leaves the last version as it was.  Only one run may change a store at a time.

A store can also be started from existing table files.  These are only referred to, never copied or changed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe import schemas

DATE = "broker_date"
_LOG = "version long, table_name string, comment string, folders array<string>"


def _log(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(_LOG).parquet(f"{path}/log")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


class VersionedStore:
    """The latest version of a store with changes that ``commit`` makes visible.

    ``read`` already shows the changes made through this object.  A tick table is kept by broker date, so
    ``rewrite`` leaves the dates alone that a change doesn't reach.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        log = _log(spark, self.path)
        self.version, self.folders = -1, {}
        if log is not None:
            self.version = log.agg(F.max("version")).first()[0]
            self.folders = {r.table_name: list(r.folders) for r in log.filter(F.col("version") == self.version).collect()}

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return _log(spark, path.rstrip("/")) is not None

    @classmethod
    def start(cls, spark: SparkSession, path: str, tables: dict[str, str]) -> VersionedStore:
        """A new store whose first version consists of existing Parquet files, by table."""
        made = cls(spark, path)
        if made.folders:
            raise ValueError(f"{path} already holds a store")
        made.folders = {name: [file] for name, file in tables.items()}
        made.commit()
        return made

    def _is_own(self, folder: str) -> bool:
        return folder.startswith("run=")

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        schema = schemas.described(name)
        parts = []
        own = [f"{self.path}/data/{name}/{f}" for f in folders if self._is_own(f)]
        dated = name == "ticks"
        full = T.StructType([*schema.fields, T.StructField(DATE, T.DateType())]) if dated else schema
        if own:
            parts.append(self.spark.read.schema(full).option("basePath", f"{self.path}/data/{name}").parquet(*own).select(*full.fieldNames()))
        for folder in folders:
            if not self._is_own(folder):
                rows = self.spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())
                parts.append(rows.withColumn(DATE, F.to_date("broker_ts")) if dated else rows)
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], full)

    def read(self, name: str) -> DataFrame:
        """A table with this object's changes; ticks also have their ``broker_date``."""
        return self._read(name, self.folders.get(name, []))

    def _write(self, name: str, rows: DataFrame) -> list[str]:
        schema = schemas.described(name)
        rows = rows.select(*(F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema.fields))
        run = f"run={uuid.uuid4().hex}"
        path = f"{self.path}/data/{name}/{run}"
        if name != "ticks":
            rows.write.parquet(path)
            return [run]
        (rows.withColumn(DATE, F.to_date("broker_ts")).repartitionByRange(DATE, "pair_id", "recv_ts")
         .write.partitionBy(DATE).parquet(path))
        try:
            files = self.spark.read.schema(schema).parquet(path).inputFiles()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            files = []
        return sorted({f"{run}/{f.split('/')[-2]}" for f in files if f"/{DATE}=" in f})

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Add rows to a table; returns the added rows as written."""
        new = self._write(name, rows)
        self.folders[name] = [*self.folders.get(name, []), *new]
        return self._read(name, new)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Give a table other rows, which may come from reading it."""
        self.folders[name] = self._write(name, rows)
        return self.read(name)

    def rewrite(self, name: str, change: Callable[[DataFrame], DataFrame], dates: Callable[[str], bool] = lambda date: True) -> None:
        """Replace the rows of a table by ``change(rows)``, of ticks only those with broker dates that ``dates`` accepts."""
        touched = [f for f in self.folders.get(name, []) if f"{DATE}=" not in f or dates(f.rsplit("=", 1)[1])]
        if touched:
            new = self._write(name, change(self._read(name, touched)))
            self.folders[name] = [f for f in self.folders[name] if f not in touched] + new

    def commit(self) -> int:
        """Make all changes visible at once; returns the number of the new version."""
        latest = _log(self.spark, self.path)
        if latest is not None and latest.agg(F.max("version")).first()[0] != self.version:
            raise RuntimeError("another run has changed the store")
        rows = [(self.version + 1, name, schemas.COMMENTS.get(name), folders) for name, folders in sorted(self.folders.items())]
        self.spark.createDataFrame(rows, _LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        self.version += 1
        return self.version
