"""Structured Streaming jobs over delivered invoice-line and customer-change files.

Sources are folders that receive Parquet files; each job runs with the
``availableNow`` trigger (everything delivered so far, in micro-batches of
``files_per_batch`` files) and keeps its progress in a checkpoint folder,
so a restart neither skips nor repeats input.

Two sink patterns are used:

* Spark's own exactly-once file sink, for a stateful de-duplication whose
  output is final when emitted (``stream_line_dedup``);
* an idempotent micro-batch log (``foreachBatch``): each micro-batch is
  written as its own ``epoch=<id>`` partition by dynamic partition
  overwrite, so a micro-batch replayed after a failure replaces exactly
  its own earlier output.  Reports whose rows can be replaced by later
  input (corrections, change events) are computed from that log by
  merge-on-read, which makes a late older event unable to overwrite a
  newer one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmetrics.functions.columns import month_label, utc_hour_start
from salesmetrics.operators import customers as cust
from salesmetrics.operators import revenue as rev
from salesmetrics.operators import changes
from salesmetrics.operators.lines import VERSION_KEY, current_lines
from salesmetrics.schema import INVOICE_LINES, LINE_KEY
from salesmetrics.session import STATE_STORE, materialize, path_exists, set_missing
from salesmetrics.sources.stored import replace_table, stored_table

CUSTOMER_UPDATES_SCHEMA = ("change_id bigint, customer_id bigint, op string, customer_name string, "
                           "country string, changed_at timestamp")
WATERMARK_DAYS = 7


def read_stream(spark: SparkSession, source_dir: str, schema, files_per_batch: int = 1) -> DataFrame:
    """A streaming DataFrame over the Parquet files delivered to ``source_dir``, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _write_epoch(df: DataFrame, epoch: int, path: str) -> None:
    (df.withColumn("epoch", F.lit(epoch)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(path))


def log_batches(stream: DataFrame, work_dir: str, reduce=None) -> str:
    """Write every micro-batch of ``stream`` to ``work_dir``/log, one idempotent partition per epoch.

    ``reduce`` shrinks a micro-batch before it is written (for example to
    the latest version of each line, which merges across epochs the same
    way).
    """
    log = f"{work_dir.rstrip('/')}/log"
    shrink = reduce or (lambda df: df)
    _run(stream.writeStream.foreachBatch(lambda df, epoch: _write_epoch(shrink(df), epoch, log)),
         f"{work_dir.rstrip('/')}/_checkpoint")
    return log


def read_log(spark: SparkSession, log: str, schema) -> DataFrame:
    """Everything stored so far in a folder the stream writes; empty when nothing was delivered."""
    if not path_exists(spark, log):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(log)
    return rows.select(*spark.createDataFrame([], schema).columns)


def _version_fields(values: list[str]) -> list[T.StructField]:
    """The columns that tell line versions apart, and ``values``."""
    return [f for f in INVOICE_LINES.fields if f.name in [*VERSION_KEY, *values]]


def streamed_lines(spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int = 1,
                   compact_every: int = 16, values: list[str] | None = None) -> DataFrame:
    """Current lines of everything delivered to ``source_dir`` so far.

    A correction replaces its earlier version and repeated deliveries count
    once.  After ``compact_every`` new micro-batches the lines are stored in
    ``work_dir``/compacted, and later runs read only newer micro-batches
    beside them.  With ``values``, only these columns and those that tell
    versions apart are read and stored; a later run can't ask for more.
    """
    fields = INVOICE_LINES.fields if values is None else _version_fields(values)
    log = log_batches(read_stream(spark, source_dir, T.StructType(fields), files_per_batch), work_dir,
                      reduce=current_lines)
    logged = read_log(spark, log, T.StructType(fields + [T.StructField("epoch", T.IntegerType())]))
    compacted_dir = f"{work_dir.rstrip('/')}/compacted"
    compacted, upto = stored_table(spark, compacted_dir), -1
    if compacted is not None:
        upto = compacted.agg(F.max("epoch")).first()[0]
        logged = logged.where(F.col("epoch") > upto).unionByName(compacted.select(*logged.columns))
    newest = logged.agg(F.max("epoch")).first()[0]
    lines = current_lines(logged.drop("epoch"))
    if newest is not None and newest - upto >= compact_every:
        lines = replace_table(lines.withColumn("epoch", F.lit(newest)), compacted_dir).drop("epoch")
    return lines


def stream_kpi_totals(spark: SparkSession, source_dir: str, work_dir: str,
                      files_per_batch: int = 1) -> DataFrame:
    """Headline figures over the current lines of everything streamed so far."""
    return rev.kpi_summary(streamed_lines(spark, source_dir, work_dir, files_per_batch,
                                          values=["customer_id", "revenue"]))


def stream_churn_candidates(spark: SparkSession, source_dir: str, work_dir: str, customers: DataFrame,
                            files_per_batch: int = 1, min_orders: int = 3,
                            inactive_days: int = 90) -> DataFrame:
    """All repeat customers idle for more than ``inactive_days`` days, over the streamed lines.

    Unknown customers are kept with a null name; there is no row limit.
    """
    lines = streamed_lines(spark, source_dir, work_dir, files_per_batch,
                           values=["customer_id", "order_date", "revenue"])
    return cust.churn_candidates(lines, customers, min_orders, inactive_days, how="left")


def stream_customer_upserts(spark: SparkSession, source_dir: str, work_dir: str, customers: DataFrame,
                            files_per_batch: int = 1) -> DataFrame:
    """The customer table kept current from a change-feed stream (any arrival order).

    Each micro-batch is reduced to one row per customer (its last event and
    first upsert) and logged as its own epoch; the table is the stored
    customers merged with the combination of all epochs, so an older event
    arriving late never overwrites a newer one.  Every run stores the table it
    reaches in ``work_dir``/customers.
    """
    base = work_dir.rstrip("/")
    log = f"{base}/last_events"
    stream = read_stream(spark, source_dir, CUSTOMER_UPDATES_SCHEMA, files_per_batch)
    _run(stream.writeStream.foreachBatch(lambda df, epoch: _write_epoch(changes.last_events(df), epoch, log)),
         f"{base}/_checkpoint")
    states = read_log(spark, log, changes.last_events(spark.createDataFrame([], CUSTOMER_UPDATES_SCHEMA)).schema)
    return replace_table(changes.merge_last_events(customers, changes.combine_last_events(states)), f"{base}/customers")


def _first_seen(stream: DataFrame) -> DataFrame:
    """The rows of a line stream whose version wasn't seen before; all versions stay in the state."""
    set_missing(stream.sparkSession, STATE_STORE)
    return stream.dropDuplicates(VERSION_KEY)


def stream_line_dedup(spark: SparkSession, source_dir: str, work_dir: str,
                      files_per_batch: int = 1) -> DataFrame:
    """Each distinct line row once, in the order first seen; later identical copies dropped.

    The de-duplication state is keyed by (invoice_id, line_no,
    ingested_at) and kept in the checkpoint, so copies delivered after a
    restart are dropped too.  The file sink commits each micro-batch once.
    """
    base = work_dir.rstrip("/")
    stream = read_stream(spark, source_dir, INVOICE_LINES, files_per_batch)
    _run(_first_seen(stream).writeStream.format("parquet").outputMode("append")
         .option("path", f"{base}/sink"), f"{base}/_checkpoint")
    return read_log(spark, f"{base}/sink", INVOICE_LINES)


def stream_hourly_ingest(spark: SparkSession, source_dir: str, work_dir: str,
                         files_per_batch: int = 1) -> DataFrame:
    """Distinct rows, distinct batches and revenue per UTC hour of arrival.

    A streaming aggregation over de-duplicated rows; the complete result of
    each micro-batch is logged as its own epoch and the newest epoch is the
    answer.  The state is one row per hour of arrival plus the row keys.
    """
    base = work_dir.rstrip("/")
    stream = _first_seen(read_stream(spark, source_dir, INVOICE_LINES, files_per_batch))
    hourly = (stream.groupBy(utc_hour_start("ingested_at").alias("window_start"))
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.size(F.collect_set("batch_id")).cast("long").alias("batches"),
                   F.coalesce(F.sum("revenue"), F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)")
                   .alias("revenue")))
    results = f"{base}/results"
    _run(hourly.writeStream.outputMode("complete")
         .foreachBatch(lambda df, epoch: _write_epoch(df, epoch, results)), f"{base}/_checkpoint")
    all_epochs = read_log(spark, results, "window_start timestamp, rows bigint, batches bigint, "
                                          "revenue decimal(20,2), epoch int")
    latest = all_epochs.agg(F.max("epoch").alias("epoch"))
    return all_epochs.join(latest, "epoch", "left_semi").drop("epoch")


def _split_by_watermark(batch: DataFrame, previous_max, days: int) -> DataFrame:
    """Flag rows whose order_date is before the latest earlier order_date minus ``days``.

    "Earlier" means a smaller ingested_at: earlier micro-batches (their
    maximum is ``previous_max``) and earlier rows of this micro-batch.  A day
    falls behind when an order more than ``days`` days younger first arrives;
    that instant is found over one row per order day.
    """
    younger = Window.orderBy(F.unix_date("order_date")).rangeBetween(days + 1, Window.unboundedFollowing)
    closed = (batch.groupBy("order_date").agg(F.min("ingested_at").alias("_first"))
              .select("order_date", F.min("_first").over(younger).alias("_closed")))
    late = F.coalesce(F.col("ingested_at") > F.col("_closed"), F.lit(False))
    if previous_max is not None:
        late = late | (F.col("order_date") < F.date_sub(F.lit(previous_max), days))
    return batch.join(closed, "order_date", "left").withColumn("dropped", late).select(*batch.columns, "dropped")


def _after_final(kept: DataFrame, final: DataFrame, last_final: str) -> DataFrame:
    """Monthly figures of ``kept`` rows, taken from ``final`` for months up to ``last_final`` that no line has left since."""
    rows = kept.withColumn("order_month", month_label("order_date"))
    later, earlier = rows.where(F.col("order_month") > last_final), rows.where(F.col("order_month") <= last_final)
    left = materialize(earlier.join(later, LINE_KEY, "left_semi").select("order_month").distinct())
    again = later.select(*LINE_KEY).unionByName(earlier.join(left, "order_month", "left_semi").select(*LINE_KEY))
    # All versions of these lines count, as one may have moved between two final months.
    figures = rev.monthly_revenue(current_lines(kept.join(again, LINE_KEY, "left_semi")))
    changed = figures.join(left, "order_month", "left_semi").unionByName(figures.where(F.col("order_month") > last_final))
    return changed.unionByName(final.join(left, "order_month", "left_anti"))


def stream_monthly_revenue_watermark(spark: SparkSession, source_dir: str, work_dir: str,
                                     files_per_batch: int = 1, days: int = WATERMARK_DAYS) -> DataFrame:
    """Monthly orders and revenue of rows on time, and the count of rows dropped as too late.

    Input is delivered in ingested_at order.  The only state carried between micro-batches is the
    newest order date seen so far (one value per epoch); kept and dropped rows
    are logged per epoch.  A month wholly behind the watermark accepts no more
    rows: its figures are stored in ``work_dir``/final_months, and later runs
    work out months after it only, and those that a correction moves a line out of.
    """
    base = work_dir.rstrip("/")
    kept_log, maxima, final_dir = f"{base}/rows", f"{base}/max_order_date", f"{base}/final_months"

    def handle(df: DataFrame, epoch: int) -> None:
        before = read_log(spark, maxima, "max_order_date date, epoch int").where(F.col("epoch") < epoch)
        previous = before.agg(F.max("max_order_date")).first()[0]
        _write_epoch(_split_by_watermark(df, previous, days), epoch, kept_log)
        top = df.agg(F.max("order_date").alias("max_order_date"))
        if previous is not None:
            top = top.select(F.greatest("max_order_date", F.lit(previous)).alias("max_order_date"))
        _write_epoch(top, epoch, maxima)

    fields = _version_fields(["order_date", "revenue"])
    stream = read_stream(spark, source_dir, T.StructType(fields), files_per_batch)
    _run(stream.writeStream.foreachBatch(handle), f"{base}/_checkpoint")
    rows = read_log(spark, kept_log, T.StructType(fields + [T.StructField("dropped", T.BooleanType())]))
    kept, final = rows.where(~F.col("dropped")).drop("dropped"), stored_table(spark, final_dir)
    last_final = final and final.agg(F.max("order_month")).first()[0]
    if last_final:
        on_time = _after_final(kept, final, last_final)
    else:
        on_time = rev.monthly_revenue(current_lines(kept))
    on_time = materialize(on_time)
    newest = read_log(spark, maxima, "max_order_date date").agg(F.max("max_order_date")).first()[0]
    if newest is not None:
        replace_table(on_time.where(F.col("order_month") < f"{newest - dt.timedelta(days):%Y-%m}"), final_dir)
    late = (rows.where("dropped").dropDuplicates(VERSION_KEY)
            .groupBy(month_label("order_date").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("dropped_rows")))
    return (on_time.join(late, "order_month", "full_outer")
            .select("order_month", F.coalesce("num_orders", F.lit(0)).alias("num_orders"),
                    F.coalesce("monthly_revenue", F.lit(0).cast("decimal(20,2)")).alias("monthly_revenue"),
                    F.coalesce("dropped_rows", F.lit(0)).alias("dropped_rows")))
