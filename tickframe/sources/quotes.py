"""Raw quote files in Parquet, CSV or JSON, always read with the fixed raw-quote schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe import schemas

FORMATS = ("parquet", "csv", "json")


def read_quotes(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw quotes tagged with broker, demo flag, symbol, point, digits and both zones.

    Nothing is inferred.  CSV files have a header line; a malformed CSV or
    JSON record fails the read instead of turning into nulls.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; use one of {FORMATS}")
    reader = spark.read.schema(schemas.RAW_QUOTES)
    if fmt == "csv":
        reader = reader.option("header", True).option("mode", "FAILFAST") \
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False) \
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
    elif fmt == "json":
        reader = reader.option("mode", "FAILFAST") \
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
    return reader.format(fmt).load(path)


def write_quotes(quotes: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write raw quotes in one of the readable formats (CSV with a header).

    CSV keeps leading and trailing spaces, since broker names differing
    only by a trailing space are different brokers.
    """
    writer = quotes.select(*schemas.RAW_QUOTES.fieldNames()).write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", True) \
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False) \
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    elif fmt == "json":
        writer = writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    writer.format(fmt).save(path)
