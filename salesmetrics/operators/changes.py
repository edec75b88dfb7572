"""Change feeds: customer upserts and deletes, customer history, and fact-line corrections.

A customer's events are ordered by (changed_at, change_id), whatever order
they arrive in, and repeated deliveries (same change_id) count once, so
every merge here is deterministic and idempotent.

Fact-line corrections are kept as a log of commits: each writes the rows of
batches not applied before and records their ids, and the table is read as
the latest version of every (invoice_id, line_no) across recorded commits
(merge on read).  A commit's cost does not grow with the table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmetrics.functions.columns import utc_date
from salesmetrics.operators.lines import current_lines
from salesmetrics.operators.tiling import ROWS_PER_PARTITION, global_rank, prefix_sum
from salesmetrics.schema import LINE_KEY
from salesmetrics.session import materialize, path_exists
from salesmetrics.sources.stored import add_rows, added_rows, new_content, newest_content, record_content

UPSERT_OPS = ("insert", "update")
KNOWN_OPS = ("insert", "update", "delete")


def clean_events(updates: DataFrame) -> DataFrame:
    """Events once per change_id, with unknown op values dropped."""
    return updates.dropDuplicates(["change_id"]).where(F.col("op").isin(*KNOWN_OPS))


def last_events(updates: DataFrame) -> DataFrame:
    """Per customer: the last event (by changed_at, then change_id) and the first upsert instant.

    Partial aggregation keeps one row per customer per task before the
    shuffle, and two such results combine with ``combine_last_events``.
    """
    return clean_events(updates).groupBy("customer_id").agg(
        F.max(F.struct("changed_at", "change_id", "op", "customer_name", "country")).alias("e"),
        F.min(F.when(F.col("op").isin(*UPSERT_OPS), F.col("changed_at"))).alias("first_upsert"))


def combine_last_events(states: DataFrame) -> DataFrame:
    """Merge several ``last_events`` results (for example one per micro-batch)."""
    return states.groupBy("customer_id").agg(F.max("e").alias("e"), F.min("first_upsert").alias("first_upsert"))


def merge_last_events(customers: DataFrame, last: DataFrame) -> DataFrame:
    """The customer table after applying each customer's last event."""
    return present_customers(_as_given(customers).join(last, "customer_id", "full_outer"))


def _as_given(customers: DataFrame) -> DataFrame:
    """Customers with their stored row in one column, ``given``."""
    return customers.select("customer_id", F.struct("customer_name", "country", "signup_date").alias("given"))


def present_customers(states: DataFrame) -> DataFrame:
    """The customers that are there after their last event ``e``, if any; ``given`` is the row from before the feed."""
    has_event, was_there = F.col("e").isNotNull(), F.col("given").isNotNull()
    value = lambda name: F.when(has_event, F.col(f"e.{name}")).otherwise(F.col(f"given.{name}")).alias(name)
    return (states.where(~has_event | F.col("e.op").isin(*UPSERT_OPS))
            .select("customer_id", value("customer_name"), value("country"),
                    F.when(was_there, F.col("given.signup_date")).otherwise(utc_date("first_upsert"))
                    .alias("signup_date")))


def customer_states(customers: DataFrame, updates: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Per customer ever known: the row from before the feed, the last event and the first upsert instant.

    ``earlier`` is the result for the part of the feed that came before, and
    takes the place of ``customers``.  Deleted customers stay in it with the
    instant of their deletion, so the parts of a feed may come in any order.
    """
    known = _as_given(customers) if earlier is None else earlier
    return (known.unionByName(last_events(updates), allowMissingColumns=True).groupBy("customer_id")
            .agg(F.max("given").alias("given"), F.max("e").alias("e"), F.min("first_upsert").alias("first_upsert")))


def update_customer_table(customers: DataFrame, updates: DataFrame, table_dir: str) -> DataFrame:
    """Merge events into the customer table stored at ``table_dir``, which starts as ``customers``."""
    spark, base = customers.sparkSession, table_dir.rstrip("/")
    newest, (number, folder) = newest_content(spark, base), new_content(spark, base)
    states = lambda content: f"{base}/states/{content.rsplit('/', 1)[1]}"
    earlier = spark.read.parquet(states(newest[1])) if newest else None
    customer_states(customers, updates, earlier).write.parquet(states(folder))
    present_customers(spark.read.parquet(states(folder))).write.parquet(folder)
    record_content(spark, base, number, folder)
    return spark.read.parquet(folder)


def apply_customer_updates(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """The customer table after the change feed: the last event of each customer decides.

    'delete' removes the customer; 'insert' or 'update' sets name and
    country (nulls included).  signup_date is kept from the table, or for a
    new customer is the UTC date of their earliest insert or update.
    """
    return merge_last_events(customers, last_events(updates))


def customer_history(customers: DataFrame, updates: DataFrame,
                     rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Every version of each customer's name and country with its validity interval.

    Version 1 of a stored customer is its stored row (valid_from null);
    each insert or update starts a version at its changed_at; every event
    ends the version open before it.  The open version is current.

    The timeline of all customers is put in one total order (customer,
    stored row first, changed_at, change_id) by the global
    ranking, so a customer with a large share of all events is spread over
    many tasks instead of one window partition.  The event that ends a
    version is the row ranked next (an equi-join on rank), and version
    numbers come from a running count of version starts.
    """
    events = clean_events(updates).select(
        "customer_id", "customer_name", "country", "changed_at", "change_id",
        F.col("op").isin(*UPSERT_OPS).alias("starts"), F.lit(0).alias("_base"))
    stored = customers.select(
        "customer_id", "customer_name", "country", F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("long").alias("change_id"), F.lit(True).alias("starts"), F.lit(1).alias("_base"))
    timeline = stored.unionByName(events).select(
        "*", (-F.col("_base")).alias("_k_base"),
        F.coalesce(F.unix_micros("changed_at"), F.lit(-(2 ** 62))).alias("_k_at"),
        F.coalesce(F.col("change_id"), F.lit(-1)).alias("_k_id"))
    order = [("customer_id", True), ("_k_base", True), ("_k_at", True), ("_k_id", True)]
    ranked, _ = global_rank(timeline, order, "_r", rows_per_partition=rows_per_partition)
    ranked = materialize(ranked.drop("_k_base", "_k_at", "_k_id"))
    following = ranked.select((F.col("_r") - 1).alias("_r"), F.col("customer_id").alias("_next_customer"),
                              F.col("changed_at").alias("_next_at"))
    ended = (ranked.join(following, "_r", "left")
             .withColumn("valid_to", F.when(F.col("_next_customer") == F.col("customer_id"), F.col("_next_at")))
             .withColumn("_s", F.col("starts").cast("long")))
    counted = prefix_sum(ended, [("_r", True)], "_s", "_cum", rows_per_partition=rows_per_partition, inclusive=True)
    offsets = counted.groupBy("customer_id").agg(F.min(F.col("_cum") - F.col("_s")).alias("_before"))
    return (counted.where("starts").join(offsets, "customer_id")
            .select("customer_id", (F.col("_cum") - F.col("_before")).cast("int").alias("version"),
                    "customer_name", "country", F.col("changed_at").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def update_customer_history(customers: DataFrame, updates: DataFrame, table_dir: str) -> DataFrame:
    """Close and append versions in the history stored at ``table_dir``, which starts from ``customers``.

    Only customers with new events are worked out again, from their stored
    first row and all their events, so late events land where they belong.
    The versions of everyone else stay as they are.
    """
    spark, base = customers.sparkSession, table_dir.rstrip("/")
    newest, (number, folder) = newest_content(spark, base), new_content(spark, base)
    events = clean_events(updates)
    if newest:
        versions, earlier = spark.read.parquet(newest[1]), added_rows(spark, base, "events")
        events = materialize(events.join(earlier, "change_id", "left_anti").select(*earlier.columns))
        if events.isEmpty():
            return versions
        changed = events.select("customer_id").distinct()
        first_rows = versions.where("version = 1 AND valid_from IS NULL").join(changed, "customer_id", "left_semi")
        own = earlier.join(changed, "customer_id", "left_semi").unionByName(events)
        history = versions.join(changed, "customer_id", "left_anti").unionByName(customer_history(first_rows, own))
    else:
        history = customer_history(customers, events)
    add_rows(events, folder, "events")
    history.write.parquet(folder)
    record_content(spark, base, number, folder)
    return spark.read.parquet(folder)


def sales_at_order_time(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Current lines with their customer's version, name and country at the end of the order day (UTC).

    ``history`` comes from ``customer_history``.  Versions are looked up once
    per customer and order day, and only a day's last version can be valid at
    its end, so a busy customer costs at most two rows per day, however many
    lines or changes they have.  All three are null for guests and for
    customers not known, not yet added or deleted by then.
    """
    version = F.struct("version", "customer_name", "country", "valid_to")
    began = F.coalesce(utc_date("valid_from"), F.lit("0001-01-01").cast("date"))
    started = history.groupBy("customer_id", began.alias("order_date")).agg(F.max(version).alias("v"))
    asked = (lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
             .select("customer_id", "order_date").distinct())
    so_far = Window.partitionBy("customer_id").orderBy("order_date").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    timeline = (asked.withColumn("_asked", F.lit(True)).unionByName(started, allowMissingColumns=True)
                .withColumn("v", F.last("v", ignorenulls=True).over(so_far)).where("_asked"))
    valid = timeline.where(F.col("v.valid_to").isNull() | (utc_date("v.valid_to") > F.col("order_date")))
    return (lines.join(valid, ["customer_id", "order_date"], "left")
            .select(*LINE_KEY, "customer_id", "product_id", "order_date", "quantity", "revenue",
                    F.col("v.version").alias("customer_version"), "v.customer_name", "v.country"))


def faulty_batches(lines: DataFrame, since: str, until: str) -> DataFrame:
    """The batch_id of every delivery file with a row that arrived from ``since`` up to before ``until`` (UTC)."""
    first, last = (F.lit(dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)) for day in (since, until))
    return lines.where((F.col("ingested_at") >= first) & (F.col("ingested_at") < last)).select("batch_id").distinct()


def withdrawn_lines(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """What becomes of current lines that came in one of ``batches`` once these are withdrawn.

    A line is 'restored' to its latest version from another file, or 'removed'.
    Columns ending in _before and _after have its values then and now.
    """
    values = ["order_date", "quantity", "revenue"]
    flagged = lines.join(batches.withColumn("_gone", F.lit(True)), "batch_id", "left").withColumn(
        "_left_at", F.when(F.col("_gone").isNull(), F.col("ingested_at")))
    versions = flagged.groupBy(*LINE_KEY).agg(
        F.max_by(F.struct("_gone", *values), "ingested_at").alias("before"),
        F.max_by(F.struct(*values), "_left_at").alias("after"))
    return versions.where("before._gone").select(
        *LINE_KEY, F.when(F.col("after").isNull(), "removed").otherwise("restored").alias("outcome"),
        *[F.col(f"{when}.{value}").alias(f"{value}_{when}") for value in values for when in ("before", "after")])


# Fact-line corrections ----------------------------------------------------------------

def _applied(spark: SparkSession, table_dir: str) -> DataFrame:
    """(commit, batch_id) of every batch whose rows are completely written."""
    schema = "commit string, batch_id string"
    if not path_exists(spark, f"{table_dir}/_applied"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table_dir}/_applied")


def apply_line_batches(spark: SparkSession, lines: DataFrame, table_dir: str,
                       batches_per_commit: int | None = None, max_commits: int | None = None,
                       compact_every: int | None = 16) -> DataFrame:
    """Upsert delivered batches into the line table at ``table_dir``, resuming after a stop.

    Batches not applied yet are written in one pass, or in commits of
    ``batches_per_commit`` batches in order of their earliest ingested_at.  A
    commit writes its rows to a folder of its own and then records the ids of
    its batches; a restart goes on with whatever batch isn't recorded, and
    rows of an unrecorded commit are never read.  Applying a batch again
    leaves the table unchanged because a line's latest version wins.  Every
    ``compact_every`` commits the current state is written as a new base, so
    reads stop scanning older commits.  ``max_commits`` stops early, as a
    crash would.
    """
    base = table_dir.rstrip("/")
    applied = _applied(spark, base)
    pending = (lines.groupBy("batch_id").agg(F.min("ingested_at").alias("_first"))
               .join(applied, "batch_id", "left_anti"))
    ranked, count = global_rank(pending, [("_first", True), ("batch_id", True)], "_pos")
    ranked = materialize(ranked)
    size = batches_per_commit or max(count, 1)
    done = applied.agg(F.count_distinct("commit")).first()[0]
    for turn in range(min(-(-count // size), max_commits if max_commits is not None else count)):
        own = ranked.where(F.floor(F.col("_pos") / size) == turn).select("batch_id")
        done += 1
        commit = f"c{done:09d}-{uuid.uuid4().hex[:8]}"
        lines.join(own, "batch_id", "left_semi").write.parquet(f"{base}/log/commit={commit}")
        own.select(F.lit(commit).alias("commit"), "batch_id").write.mode("append").parquet(f"{base}/_applied")
        if compact_every and done % compact_every == 0:
            compact_line_table(spark, base)
    return read_line_table(spark, base)


def _latest_base(spark: SparkSession, table_dir: str) -> tuple[str, str] | None:
    """The last commit that the newest base covers, and the base's folder."""
    if not path_exists(spark, f"{table_dir}/_bases"):
        return None
    newest = spark.read.parquet(f"{table_dir}/_bases").agg(F.max(F.struct("upto", "folder")).alias("b")).first()["b"]
    return newest and tuple(newest)


def compact_line_table(spark: SparkSession, table_dir: str) -> None:
    """Write the current state as a new base covering every recorded commit.

    Later reads take that base plus newer commits only.  A base has a folder
    of its own and is recorded after it is completely written.
    """
    base = table_dir.rstrip("/")
    upto, newest = _applied(spark, base).agg(F.max("commit")).first()[0], _latest_base(spark, base)
    if upto is None or newest and newest[0] == upto:
        return
    folder = f"base/{upto}-{uuid.uuid4().hex[:8]}"
    read_line_table(spark, base).write.parquet(f"{base}/{folder}")
    spark.createDataFrame([(upto, folder)], "upto string, folder string").write.mode("append").parquet(f"{base}/_bases")


def read_line_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current line table: latest version per (invoice_id, line_no) over recorded commits.

    Reads the newest compacted base, if any, and the recorded commits after
    it; the latest ingested_at wins across both.
    """
    base = table_dir.rstrip("/")
    columns = ["invoice_id", "line_no", "customer_id", "product_id", "quantity", "unit_price", "order_date",
               "revenue", "ingested_at", "batch_id"]
    commits, newest = _applied(spark, base).select("commit").distinct(), _latest_base(spark, base)
    log = spark.read.parquet(f"{base}/log").join(commits, "commit", "left_semi")
    if newest:
        log = log.where(F.col("commit") > newest[0]).select(*columns).unionByName(
            spark.read.parquet(f"{base}/{newest[1]}"))
    return current_lines(log.select(*columns))
