"""Exact global ranks, equal-count tiles and running sums without a single-task sort.

Spark evaluates an unpartitioned window (``ntile(4).over(Window.orderBy(x))``)
in one task.  Here rows are range-partitioned and sorted on the full sort
key, which ends with a unique id, so a value that many rows share is still
split.  The sorted partitions are checkpointed to the shared folder; their
row counts or sums (one row per partition) give every partition's offset,
and a row's rank is that offset plus its place in the partition.  Tiles need no
sort at all: counts per value range lead to the rows at the tile borders.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmetrics.session import materialize

# Rows sorted in one task.
ROWS_PER_PARTITION = 1_000_000
# Counts that one pass over the values returns for each tile border.
BINS = 4096

Order = Sequence[tuple[str, bool]]


def _sort_keys(order: Order) -> list[Column]:
    """Ascending sort keys: a descending column is negated."""
    return [F.col(c) if asc else -F.col(c) for c, asc in order]


def _sorted(df: DataFrame, order: Order, n: int, rows_per_partition: int) -> DataFrame:
    """Rows in global order over stored partitions, numbered in ``_part``."""
    keys = _sort_keys(order)
    parts = max(1, -(-n // rows_per_partition))
    return materialize(df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)).withColumn(
        "_part", F.spark_partition_id())


def _with_offsets(parts: DataFrame, amount: Column) -> DataFrame:
    """Adds ``_offset``, the ``amount`` aggregated over all earlier partitions."""
    per_part = parts.groupBy("_part").agg(amount.alias("_offset"))
    offsets, total = [], 0
    for part, own in sorted(per_part.collect()):
        offsets.append((part, total))
        total += own or 0
    offsets = parts.sparkSession.createDataFrame(offsets, per_part.schema)
    return parts.join(F.broadcast(offsets), "_part")


def global_rank(df: DataFrame, order: Order, rank_col: str = "rank", n: int | None = None,
                rows_per_partition: int = ROWS_PER_PARTITION) -> tuple[DataFrame, int]:
    """Adds the zero-based position of every row in ``order``; returns it with the row count.

    ``order`` lists (column, ascending) pairs and must end with a unique
    column, so the order is total.  Descending columns must be numeric.
    """
    if n is None:
        # The input is read again after counting: materialise it once.
        df = materialize(df)
        n = df.count()
    # The low 33 bits of the generated id count the rows of a partition.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    parts = _sorted(df, order, n, rows_per_partition).withColumn("_place", place)
    ranked = _with_offsets(parts, F.count(F.lit(1))).withColumn(rank_col, F.col("_offset") + F.col("_place"))
    return ranked.drop("_part", "_place", "_offset"), n


def _as_long(df: DataFrame, column: str, ascending: bool) -> Column:
    """An integer, date or decimal column as a long in the same order, or the reverse one; nulls are the least."""
    kind, value = df.schema[column].dataType, F.col(column)
    if isinstance(kind, T.DecimalType):
        value = (value * 10 ** kind.scale).cast("long")
    elif isinstance(kind, T.DateType):
        value = F.unix_date(value)
    elif not isinstance(kind, T.IntegralType):
        raise TypeError(f"{column} is neither an integer nor a date or decimal")
    value = value.cast("long")
    return F.coalesce(value if ascending else -value, F.lit(-(1 << 63)))


@dataclass(frozen=True)
class _Range:
    """Rows that agree in the first keys of an order and whose next key lies between two values."""

    keys: tuple[str, ...]
    equal: tuple[int, ...]
    low: int
    high: int


def _inside(r: _Range) -> Column:
    inside = F.col(r.keys[len(r.equal)]).between(r.low, r.high)
    for name, value in zip(r.keys, r.equal):
        inside = inside & (F.col(name) == value)
    return inside


def _counted(df: DataFrame, ranges: Sequence[_Range], bins: int) -> dict[_Range, list]:
    """Histograms of each range's next key: row count and least and greatest values per bin, in order."""
    entries = []
    for number, r in enumerate(ranges):
        at = len(r.equal)
        key, following = r.keys[at], r.keys[min(at + 1, len(r.keys) - 1)]
        # Bins are a power of two wide, so their numbers come from shifts, which can't overflow.
        shift = next(s for s in range(64) if (r.high >> s) - (r.low >> s) < bins)
        entries.append(F.when(_inside(r), F.struct(
            F.lit(number).alias("range"), (F.shiftright(key, shift) - F.lit(r.low >> shift)).alias("bin"),
            F.col(key).alias("key"), F.col(following).alias("next"))))
    rows = (df.select(F.inline(F.array_compact(F.array(*entries)))).groupBy("range", "bin")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("key").alias("low"), F.max("key").alias("high"),
                 F.min("next").alias("next_low"), F.max("next").alias("next_high")).collect())
    found = {r: [] for r in ranges}
    for row in sorted(rows, key=lambda row: (row["range"], row["bin"])):
        found[ranges[row["range"]]].append(row)
    return found


def _listed(df: DataFrame, ranges: Sequence[_Range]) -> dict[_Range, list[tuple[int, ...]]]:
    """The keys of all rows in ranges known to hold few, in order."""
    entries = [F.when(_inside(r), F.struct(F.lit(number).alias("range"), F.array(*r.keys).alias("keys")))
               for number, r in enumerate(ranges)]
    found = {r: [] for r in ranges}
    for number, keys in df.select(F.inline(F.array_compact(F.array(*entries)))).collect() if ranges else []:
        found[ranges[number]].append(tuple(keys))
    return {r: sorted(rows) for r, rows in found.items()}


def rows_at(df: DataFrame, wanted: dict[_Range, Sequence[int]], bins: int) -> dict[tuple, tuple[int, ...]]:
    """The keys of the rows at some zero-based positions of several orders, without sorting.

    ``wanted`` maps each order (long columns, the last one unique, and the
    limits of the first) to its positions.  Counts per value range show which
    range holds a position, and only that range is counted again in finer steps,
    then by the next key among rows with equal ones, until it holds no more than
    ``bins`` rows, which are then listed.  One pass serves all orders and
    positions, and returns at most ``bins`` rows for each of them.
    """
    open_ = {(r.keys, n): (r, n) for r, positions in wanted.items() for n in positions}
    small = {}
    while open_:
        counted = _counted(df, list(dict.fromkeys(r for r, _ in open_.values())), bins)
        for target, (r, rank) in list(open_.items()):
            for part in counted[r]:
                if rank < part["rows"]:
                    break
                rank -= part["rows"]
            if part["low"] == part["high"] and len(r.equal) + 1 < len(r.keys):
                r = _Range(r.keys, (*r.equal, part["low"]), part["next_low"], part["next_high"])
            else:
                r = _Range(r.keys, r.equal, part["low"], part["high"])
            if part["rows"] <= bins or r.low == r.high:
                small[target] = r, rank
                del open_[target]
            else:
                open_[target] = r, rank
    listed = _listed(df, list(dict.fromkeys(r for r, _ in small.values())))
    return {target: listed[r][rank] for target, (r, rank) in small.items()}


def add_tiles(df: DataFrame, specs: Sequence[tuple[str, Order]], tiles: int = 4, materialized: bool = False) -> DataFrame:
    """Adds one equal-count tile column (1..tiles) per (name, order) spec, by the SQL ``NTILE`` rule.

    Each tile holds n div tiles rows and the first n mod tiles tiles one more.
    Histograms find the last row of every tile (``rows_at``), and a row's tile
    follows from comparing it with those few rows, so nothing is sorted or
    shuffled.  The input is read several times: it is materialised first,
    unless ``materialized`` says it already reads from a checkpoint (or another
    stored table) cheaply.
    """
    if not materialized:
        df = materialize(df)
    keyed, orders = df, []
    for number, (_, order) in enumerate(specs):
        orders.append(tuple(f"_key_{number}_{i}" for i in range(len(order))))
        keyed = keyed.withColumns({key: _as_long(df, c, up) for key, (c, up) in zip(orders[-1], order)})
    n, *limits = keyed.agg(F.count(F.lit(1)), *[f(keys[0]) for keys in orders for f in (F.min, F.max)]).first()
    sizes = [n // tiles + (k < n % tiles) for k in range(tiles)]
    last = sorted({sum(sizes[:k]) - 1 for k in range(1, tiles)} - {-1, n - 1})
    wanted = {_Range(keys, (), *limits[2 * i:2 * i + 2]): last for i, keys in enumerate(orders)}
    found = rows_at(keyed, wanted, BINS)
    for (name, _), keys in zip(specs, orders):
        row = F.struct(*keys)
        beyond = [(row > F.struct(*[F.lit(v).cast("long").alias(k) for k, v in zip(keys, found[keys, n])])).cast("int")
                  for n in last]
        keyed = keyed.withColumn(name, sum(beyond, F.lit(1)))
    return keyed.drop(*[key for keys in orders for key in keys])


def prefix_sum(df: DataFrame, order: Order, value: str, out_col: str,
               rows_per_partition: int = ROWS_PER_PARTITION, inclusive: bool = False) -> DataFrame:
    """Adds the running sum of ``value`` over all earlier rows in ``order``.

    With ``inclusive`` the row's own value is included.
    """
    df = materialize(df)
    parts = _with_offsets(_sorted(df, order, df.count(), rows_per_partition), F.sum(value))
    within = Window.partitionBy("_part").orderBy(*_sort_keys(order)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    return parts.withColumn(out_col, F.col("_offset") + F.coalesce(F.sum(value).over(within), F.lit(0))).drop(
        "_part", "_offset")
