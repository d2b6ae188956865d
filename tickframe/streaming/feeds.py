"""Structured Streaming over live quote files.

The stream is one of arriving files: each micro-batch checks its files' own
schemas, lists those that do not fit in a quarantine and hands the quotes of
the others to a handler.  A file that cannot be read fails the batch, which a
restart repeats, so no quote is lost to a storage fault.

The stateful steps (repeat dropping, bad-tick flags, tick numbering, catalog
registration, candles) continue every feed from the state written by the
batch before, using the same blocked scans as the batch jobs, so a hot feed is
spread over many tasks inside a micro-batch.  Output and state are written per
batch id with partition overwrite, so a batch replayed after a failure or
restart rewrites the same files instead of adding rows.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickframe import schemas
from tickframe.functions import timefn
from tickframe.operators import clean, sequence
from tickframe.plans import ingest as ingest_plan
from tickframe.sources import store

BATCH = "batch"


def fits_quotes(schema: StructType) -> bool:
    """Whether a file has every raw-quote column with its type; further columns are ignored."""
    found = {f.name: f.dataType for f in schema}
    return all(found.get(f.name) == f.dataType for f in schemas.RAW_QUOTES)


def stream_quotes(spark: SparkSession, path: str, target: str, handler: Callable[[DataFrame, int], None],
                  files_per_batch: int | None = None) -> None:
    """Hand the raw quotes of all files that arrived in ``path`` to ``handler(quotes, batch_id)``.

    A micro-batch has ``files_per_batch`` files, oldest first, or all that are
    waiting.  Files that do not fit the raw-quote schema are rejected whole and
    listed in ``<target>/misfits``.  Progress is kept in ``<target>/checkpoint``:
    running again continues after the last finished batch.
    """
    target = target.rstrip("/")

    def batch(files: DataFrame, batch_id: int) -> None:
        session = files.sparkSession
        # One name per file of this micro-batch, which Spark's driver listed itself.
        paths = [r.path for r in files.select("path").collect()]
        with ThreadPoolExecutor(8) as pool:
            fits = list(pool.map(lambda p: fits_quotes(session.read.parquet(p).schema), paths))
        misfits = [(p,) for p, ok in zip(paths, fits) if not ok]
        if misfits:
            (session.createDataFrame(misfits, "path string").withColumn(BATCH, F.lit(batch_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(BATCH).parquet(f"{target}/misfits"))
        good = [p for p, ok in zip(paths, fits) if ok]
        if good:
            handler(session.read.schema(schemas.RAW_QUOTES).parquet(*good), batch_id)

    # Only the paths are used, so this source never reads the files' content.
    files = spark.readStream.format("binaryFile").schema(
        "path string, modificationTime timestamp, length long, content binary")
    if files_per_batch:
        files = files.option("maxFilesPerTrigger", files_per_batch)
    (files.load(path).select("path").writeStream.foreachBatch(batch)
     .option("checkpointLocation", f"{target}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def merge_quotes(spark: SparkSession, path: str, target: str, files_per_batch: int | None = None) -> DataFrame:
    """Every quote of the files in ``path``, merged into ``<target>/quotes``."""
    sink = f"{target.rstrip('/')}/quotes"

    def write(quotes: DataFrame, batch_id: int) -> None:
        (quotes.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(sink))
    stream_quotes(spark, path, target, write, files_per_batch)
    return spark.read.schema(schemas.RAW_QUOTES).parquet(sink).drop(BATCH)


def run_until_done(df: DataFrame, sink: str, checkpoint: str, fmt: str = "parquet",
                   mode: str = "append") -> StreamingQuery:
    """Write a stream to ``sink`` until every available file is processed."""
    q = (df.writeStream.format(fmt).outputMode(mode)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True)
         .start(sink))
    q.awaitTermination()
    return q


def _previous_state(spark: SparkSession, state_path: str, batch_id: int) -> DataFrame | None:
    """Per-feed state after the latest batch before ``batch_id``, if any."""
    states = store.read_existing(spark, state_path)
    if states is None:
        return None
    earlier = states.filter(F.col(BATCH) < batch_id)
    last = earlier.agg(F.max(BATCH)).first()[0]
    if last is None:
        return None
    return earlier.filter(F.col(BATCH) == last).drop(BATCH)


class CleanBatches:
    """``foreachBatch`` handler: cleaned ticks (seq, is_bad, tick_no) per batch.

    Writes ``<target>/clean`` and ``<target>/state``, both partitioned by
    batch id.  State holds per feed the last raw quote, the last kept
    broker epoch, the receive high-water mark and the last tick number.
    """

    def __init__(self, target: str, block_rows: int = 1 << 20):
        self.target = target.rstrip("/")
        self.block_rows = block_rows

    @property
    def out_path(self) -> str:
        return f"{self.target}/clean"

    @property
    def state_path(self) -> str:
        return f"{self.target}/state"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = _previous_state(spark, self.state_path, batch_id)
        batch = clean.without_replays(batch, state)
        cleaned = clean.clean_quotes(batch, self.block_rows, state=state)
        usable = clean.zones_ok() & clean.prices_ok()
        timed = clean.with_prices(clean.with_clocks(cleaned))
        out = timed.select(
            "seq", "is_bad", "tick_no", *schemas.FEED_COLUMNS,
            *[F.when(usable, F.col(c)).alias(c)
              for c in ("broker_ts", "recv_ts", "bid", "ask", "last", "volume")],
            usable.alias("usable"))
        self._write(out, "clean", batch_id)
        new_state = clean.feed_state(batch, cleaned, previous=state)
        (new_state.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(self.state_path))

    def _write(self, rows: DataFrame, name: str, batch_id: int) -> None:
        # A folder per batch exists even without rows, and a repeated batch replaces its own.
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            f"{self.target}/{name}/{BATCH}={batch_id}")

    def result(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.out_path).drop(BATCH)


def stream_clean_ticks(spark: SparkSession, path: str, target: str, block_rows: int = 1 << 20,
                       files_per_batch: int | None = None) -> DataFrame:
    """Clean the quote files in ``path`` batch by batch; returns seq, is_bad and tick_no of all kept quotes.

    Checkpoint and output live under ``target``; running again after a
    stop resumes after the last committed batch.
    """
    handler = CleanBatches(target, block_rows)
    stream_quotes(spark, path, target, handler, files_per_batch)
    return handler.result(spark).select("seq", "is_bad", "tick_no")


class IngestBatches:
    """``foreachBatch`` handler running the batch ingest on each micro-batch.

    The catalog is registered before ticks are written, the batch id names
    the written partition and the ingest log entry, and per-feed state is
    carried from batch to batch.  A batch already in the log is skipped.
    """

    def __init__(self, source: str, target: str, block_rows: int = 1 << 20):
        self.source = source
        self.target = target.rstrip("/")
        self.block_rows = block_rows

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        name = f"stream-{batch_id:012d}"
        cat = {n: ingest_plan.current_table(spark, self.target, n, self.source)
               for n in ("brokers", "pairs", "aliases", "pair_aliases")}
        previous = _previous_feed_state(spark, self.target, name)
        batch = clean.without_replays(batch, previous)
        stored = ingest_plan.stored_ticks(spark, self.target,
                                          store.read_table(spark, self.source, "ticks"))
        ingest_plan.ingest(spark, batch, cat, stored, self.target, name, self.block_rows, previous)

    def result(self, spark: SparkSession) -> DataFrame:
        return store.read_table(spark, self.target, "ticks").select(*schemas.TICK_COLUMNS)


def _previous_feed_state(spark: SparkSession, target: str, name: str) -> DataFrame | None:
    states = store.read_existing(spark, store.table_path(target, "feed_state"))
    if states is None:
        return None
    earlier = states.filter(F.col(BATCH) < name)
    last = earlier.agg(F.max(BATCH)).first()[0]
    if last is None:
        return None
    return earlier.filter(F.col(BATCH) == last).drop(BATCH)


def stream_ingest(spark: SparkSession, path: str, source: str, target: str, block_rows: int = 1 << 20,
                  files_per_batch: int | None = None) -> DataFrame:
    """Ingest the quote files in ``path`` into the store at ``target`` (catalog from ``source``)."""
    handler = IngestBatches(source, target, block_rows)
    stream_quotes(spark, path, target, handler, files_per_batch)
    return handler.result(spark)


class CandleBatches(CleanBatches):
    """``foreachBatch`` handler: cleans a batch, then brings the candles up to date.

    A batch's watermark is the greatest broker time of all earlier batches minus
    ``delay``.  Ticks whose bucket had ended by then are left out of the candles
    but stay among the clean ticks.  Buckets that the batch's own ticks close are
    written to ``<target>/candles``, the others to ``<target>/open`` for the next
    batch, so neither depends on how many files a batch has.
    """

    def __init__(self, target: str, seconds: int, delay: timedelta, block_rows: int = 1 << 20):
        super().__init__(target, block_rows)
        self.seconds = seconds
        self.delay = delay

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        super().__call__(batch, batch_id)
        spark = batch.sparkSession
        ticks = spark.read.parquet(f"{self.out_path}/{BATCH}={batch_id}").filter("usable")
        marks = store.read_existing(spark, f"{self.target}/marks", f"latest long, {BATCH} int")
        before, previous = (None, None) if marks is None else (
            marks.filter(F.col(BATCH) < batch_id).agg(F.max("latest"), F.max(BATCH)).first())
        newest = ticks.agg(F.max(F.unix_micros("broker_ts"))).first()[0]
        latest = max((t for t in (before, newest) if t is not None), default=None)
        candles = one_tick_candles(ticks, self.seconds)
        if before is not None:
            candles = candles.filter(~self._ended_by(before))
        if previous is not None:
            still_open = spark.read.schema(candles.schema).parquet(f"{self.target}/open/{BATCH}={previous}")
            candles = candles.unionByName(still_open)
        # Merging sorts all ticks, so it is done once for both kinds of candles.
        candles = sequence.materialize(merge_candles(candles))
        closed = F.lit(False) if latest is None else self._ended_by(latest)
        self._write(candles.filter(closed), "candles", batch_id)
        self._write(candles.filter(~closed), "open", batch_id)
        self._write(spark.createDataFrame([(latest,)], "latest long"), "marks", batch_id)

    def _ended_by(self, latest: int) -> F.Column:
        """Whether a bucket ends at or before the watermark that follows ``latest``."""
        allowed = latest - self.delay // timedelta(microseconds=1)
        return F.unix_micros("bucket_start") + F.lit(self.seconds * 1_000_000) <= F.lit(allowed)

    def result(self, spark: SparkSession) -> DataFrame:
        closed = spark.read.parquet(f"{self.target}/candles")
        return closed.select(
            *schemas.FEED_COLUMNS, "bucket_start", F.col("first.bid").alias("open_bid"), F.col("first.ask").alias("open_ask"),
            "high_bid", "high_ask", "low_bid", "low_ask", F.col("last.bid").alias("close_bid"),
            F.col("last.ask").alias("close_ask"), "trade_volume", "tick_volume")


def one_tick_candles(ticks: DataFrame, seconds: int) -> DataFrame:
    """A candle for every tick, to be merged; ``first`` and ``last`` order by receive time, number and seq."""
    quote = F.struct("recv_ts", "tick_no", "seq", "bid", "ask")
    return ticks.select(
        *schemas.FEED_COLUMNS, timefn.time_bucket("broker_ts", seconds).alias("bucket_start"),
        quote.alias("first"), quote.alias("last"), F.col("bid").alias("high_bid"), F.col("ask").alias("high_ask"),
        F.col("bid").alias("low_bid"), F.col("ask").alias("low_ask"),
        F.coalesce("volume", F.lit(0)).cast(schemas.VOLUME).alias("trade_volume"),
        F.lit(1).cast(schemas.VOLUME).alias("tick_volume"))


def merge_candles(candles: DataFrame) -> DataFrame:
    """One candle per feed and bucket from any number of partial ones."""
    how = {"first": F.min, "last": F.max, "high_bid": F.max, "high_ask": F.max, "low_bid": F.min, "low_ask": F.min}
    volumes = [F.sum(c).cast(schemas.VOLUME).alias(c) for c in ("trade_volume", "tick_volume")]
    return candles.groupBy(*schemas.FEED_COLUMNS, "bucket_start").agg(*[f(c).alias(c) for c, f in how.items()], *volumes)


def stream_candles(spark: SparkSession, path: str, target: str, seconds: int, delay: timedelta,
                   block_rows: int = 1 << 20, files_per_batch: int | None = None) -> DataFrame:
    """Candles per feed and closed bucket of broker time from the quote files in ``path``.

    ``delay`` is the lateness allowance.  Every clean tick, late ones included, is
    kept in ``<target>/clean``.
    """
    handler = CandleBatches(target, seconds, delay, block_rows)
    stream_quotes(spark, path, target, handler, files_per_batch)
    return handler.result(spark)


def stream_throughput(quotes_stream: DataFrame, seconds: int, delay: str) -> DataFrame:
    """Quotes, active brokers and active feeds per interval of receive time, from a quote stream.

    Quotes with unusable zones are left out and replayed copies (same seq
    and receive time) count once; de-duplication state is dropped once the
    watermark passes.  Distinct brokers and feeds are counted as the size
    of a per-interval set, which streaming aggregation supports; the sets
    hold at most the feeds active in one interval.  Append mode emits an
    interval once the watermark passes its end.
    """
    q = (clean.with_clocks(quotes_stream.filter(clean.zones_ok()))
         .withWatermark("recv_ts", delay)
         .dropDuplicates(["seq", "recv_ts"]))
    broker = F.struct(*[F.col(c) for c in schemas.BROKER_KEY])
    feed = F.struct(*[F.col(c) for c in schemas.FEED_COLUMNS])
    return (q.groupBy(F.window("recv_ts", f"{seconds} seconds").alias("w"))
            .agg(F.count(F.lit(1)).alias("quotes"),
                 F.size(F.collect_set(broker)).cast("long").alias("brokers"),
                 F.size(F.collect_set(feed)).cast("long").alias("feeds"))
            .select(F.col("w.start").alias("interval_start"), "quotes", "brokers", "feeds"))
