"""Groups of documents whose word shingles overlap, by an exact join in the Jaccard metric.

The Jaccard distance of shingle sets is a metric, so distances to a few
pivots tell which documents can be close: two documents linked at distance r
differ by at most r in their distance to any pivot.  That says little about
documents that have nothing in common, all at distance 1, so the join goes
from coarse to fine:

1. ``candidates`` drops documents that cannot have a partner.  Linked sets
   must share a known part of their smallest hashes; a document most of
   whose small hashes nobody shares has no links.
2. Every rare shingle of the others picks a pivot among the documents that
   hold it, and each pivot's region is all documents it was picked for.
   Linked documents share a rare shingle, hence a region.  The smaller one of
   them holds it among even fewer rare ones and leads there; a region that
   nobody leads has no links.  So pages of one template stay apart, unless the
   template alone makes them similar.
3. A region is joined exactly.  Pivots are compared with the documents that
   size, component and the triangle inequality leave open; documents already
   in one component need no comparison.  Regions too large for a task are
   first joined with several pivots at once, spread over tasks, until what
   remains outside the region's main component has been a pivot.

No step drops documents or caps a group, and no step lists all pairs of one.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmetrics.llm.text import chunks, grams, raw_text, words
from salesmetrics.operators.baskets import connected_components
from salesmetrics.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = Fraction(3, 4)
# Share of a set that linked documents must have in common among their smallest hashes.
COMMON = Fraction(3, 20)
# Shingles of a region joined in one task, and pivots that a larger region uses at a time.
REGION_SHINGLES, REGION_PIVOTS = 1 << 22, 32

# The bits of a shingle that choose regions; chance matches stay rare up to some 10^14 shingles.
_REGION_BITS = (1 << 48) - 1
# Stands for documents that already know that a hash is shared.
_NOBODY = np.iinfo(np.int64).min
_BLOCK = pa.schema([("range", pa.int64()), ("hashes", pa.binary()), ("ids", pa.binary()), ("counts", pa.binary())])


def _packed(arrays: list[np.ndarray]) -> pa.Array:
    """One binary value per array: all first bytes, all second bytes and so on, as equal high bytes compress well."""
    return pa.array([x.view(np.uint8).reshape(-1, x.itemsize).T.tobytes() for x in arrays], pa.binary())


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.concatenate([np.frombuffer(x.as_buffer(), np.uint8).reshape(width, -1).T.copy().view(kind)[:, 0]
                           for x in column])


def shingle_sets(texts: pa.Array, n: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the runs of ``n`` words of each text; a shorter text is one run."""
    data, offsets = raw_text(texts)
    for first, last in chunks(offsets):
        hashes, _, _, at = words(data, offsets[first:last + 1])
        runs = grams(hashes, n)
        for start, end in zip(at[:-1], at[1:]):
            own = np.sort(runs[start:end - n + 1] if end - start >= n else grams(hashes[start:end], max(end - start, 1)))
            yield own[np.append(True, own[1:] != own[:-1])] if len(own) else own


def profiles(docs: DataFrame, n: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, k1, k2) of every document; k1 and k2 together tell equal sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([(len(x), x.sum(), np.bitwise_xor.reduce(x * x | np.uint64(1)) if len(x) else 0)
                             for x in shingle_sets(batch.column(1), n)], np.uint64).reshape(-1, 3).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, np.ascontiguousarray(rows.T))],
                                             ["doc_id", "n_shingles", "k1", "k2"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, k1 long, k2 long")


def candidates(docs: DataFrame, similarity: Fraction = SIMILARITY, n: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, shared): how many of a document's smallest hashes others may share; without any, no row.

    Sets x and y linked at similarity s have at least s * max(|x|, |y|)
    elements in common.  Of the smallest |x| - s|x| + c|x| hashes of x and
    those of y, at least min(c|x|, c|y|) >= s * c|x| are then common.

    Hashes are exchanged in packed blocks by range, shortened to 32 bits
    within a range: a chance match keeps a document, it never loses one.  A
    hash that several documents of a batch hold is counted there and sent on
    once, so a very common one costs a row per batch.
    """
    ranges = 4 * max(1, docs.rdd.getNumPartitions())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            small = [x[:len(x) - ceil(similarity * len(x)) + ceil(COMMON * len(x))]
                     for x in shingle_sets(batch.column(1), n)]
            hashes = np.concatenate(small) if small else np.zeros(0, np.uint64)
            rows = np.repeat(np.arange(len(ids)), list(map(len, small)))
            order = np.argsort(hashes, kind="stable")
            hashes, rows = hashes[order], rows[order]
            new = np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)]
            single = new & np.append(new[1:], True)[:len(hashes)]
            here = np.bincount(rows[~single], minlength=len(ids))
            if here.any():
                yield pa.RecordBatch.from_arrays([pa.array([-1 - int(hashes[0] >> np.uint64(2))]), _packed([hashes[:0]]),
                                                  _packed([ids[here > 0]]), _packed([here[here > 0]])], schema=_BLOCK)
            rows = np.where(single, rows, -1)[new]
            hashes = hashes[new]
            # The high bits choose the range, the next 32 stand for the hash within it.
            part = ((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
            rest = (hashes * np.uint64(ranges)) >> np.uint64(32)
            edges = np.flatnonzero(np.diff(part)) + 1
            if len(hashes):
                blocks = np.split(rest.astype(np.uint32), edges), np.split(np.where(rows < 0, _NOBODY, ids[rows]), edges)
                yield pa.RecordBatch.from_arrays([pa.array(part[np.append(0, edges)].astype(np.int64)), *map(_packed, blocks),
                                                  pa.nulls(len(edges) + 1, pa.binary())], schema=_BLOCK)

    def deal(ids: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Counts in one block per part of the ids."""
        part = ids % ranges
        order = np.argsort(part, kind="stable")
        edges = np.flatnonzero(np.diff(part[order])) + 1
        blocks = [np.split(x[order], edges) for x in (ids, counts)] if len(ids) else [[], []]
        return pa.table([pa.array(part[order][np.append(0, edges)] if len(ids) else part), *map(_packed, blocks)],
                        ["part", "ids", "counts"])

    def meet(table: pa.Table) -> pa.Table:
        ids = _unpacked(table["ids"], np.int64)
        if table["range"][0].as_py() < 0:
            return deal(ids, _unpacked(table["counts"], np.int64))
        hashes = _unpacked(table["hashes"], np.uint32)
        order = np.argsort(hashes, kind="stable")
        again = np.diff(hashes[order]) == 0
        shared = np.zeros(len(hashes), bool)
        shared[order[1:][again]] = shared[order[:-1][again]] = True
        return deal(*np.unique(ids[shared & (ids != _NOBODY)], return_counts=True))

    def add(table: pa.Table) -> pa.Table:
        ids, at = np.unique(_unpacked(table["ids"], np.int64), return_inverse=True)
        shared = np.zeros(len(ids), np.int64)
        np.add.at(shared, at, _unpacked(table["counts"], np.int64))
        return pa.table({"doc_id": ids, "shared": shared})

    sent = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        send, "range long, hashes binary, ids binary, counts binary")
    return (sent.groupBy("range").applyInArrow(meet, "part long, ids binary, counts binary")
            .groupBy("part").applyInArrow(add, "doc_id long, shared long"))


def region_links(ids: np.ndarray, sets: list[np.ndarray], leads: np.ndarray,
                 similarity: Fraction) -> list[tuple[int, int]]:
    """Links that connect the components of a region, each found by comparing whole sets.

    One of two linked sets leads, so only those that do become pivots.
    """
    sizes = np.array(list(map(len, sets)))
    starts = np.cumsum(sizes) - sizes
    vocabulary, terms = np.unique(np.concatenate(sets), return_inverse=True)
    radius, component = float(1 - similarity) + 1e-9, np.arange(len(ids))
    links, distances, compared = [], [], np.zeros(len(ids), bool)
    for pivot in np.flatnonzero(leads):
        open_ = component != component[pivot]
        if not open_.any():
            break
        compared[pivot] = True
        open_ &= ~compared & (sizes * similarity.denominator >= sizes[pivot] * similarity.numerator) & (
            sizes[pivot] * similarity.denominator >= sizes * similarity.numerator)
        for known in distances[-8:]:
            open_ &= ~(np.abs(known - known[pivot]) > radius)
        if not open_.any():
            continue
        held = np.zeros(len(vocabulary), np.int32)
        held[terms[starts[pivot]:starts[pivot] + sizes[pivot]]] = 1
        common = np.add.reduceat(held[terms], starts)
        union = sizes + sizes[pivot] - common
        distances.append(1 - common / union)
        for other in np.flatnonzero(open_ & (common * similarity.denominator >= union * similarity.numerator)):
            if component[other] != component[pivot]:
                component[component == component[other]] = component[pivot]
                links.append((int(ids[pivot]), int(ids[other])))
    return links


def _prefix(n: str, common: Fraction) -> str:
    """SQL: how many of n shingles, in any fixed order, include one of any other set's with that share in common."""
    up, down = common.numerator, common.denominator
    return f"({n} - ({up} * {n} + {down - 1}) div {down} + 1)"


def regions(sets: DataFrame, similarity: Fraction = SIMILARITY) -> DataFrame:
    """(region, set_id, n, leads): the pivots' regions over ``sets`` (set_id, n, shingles), of two sets or more.

    Linked sets x and y at similarity s have at least s/(1+s) * (|x| + |y|)
    shingles in common.  That is s|y| of the larger one's, and 2s/(1+s) * |x| of
    the smaller one's, which therefore leads in a region after fewer shingles.

    Shingles are taken rarest first, so those that only one set holds use up
    most of a set's prefix and widespread ones come in last.  Shingles are
    shortened for this; those of one set that then tie are all taken, so a
    chance match adds to a region and never leaves a set out.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                own = [np.frombuffer(x.as_buffer(), np.int64) for x in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(own) & _REGION_BITS), pa.array(np.repeat(part.column(0).to_numpy(), list(map(len, own))))],
                    ["shingle", "set_id"])

    postings = sets.select("set_id", "shingles").mapInArrow(spread, "shingle long, set_id long")
    common = postings.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    by_set = W.partitionBy("set_id")
    rare = (postings.join(common, "shingle")
            .withColumn("held", F.count(F.lit(1)).over(by_set))
            .withColumn("place", F.rank().over(by_set.orderBy("sets", "shingle")))
            .join(sets.select("set_id", "n"), "set_id")
            .where(f"place <= {_prefix('n', similarity)} - (n - held)")
            .selectExpr("shingle", "set_id", "n",
                        f"place <= {_prefix('n', 2 * similarity / (1 + similarity))} - (n - held) as leads"))
    rare = materialize(rare)
    pivots = (rare.groupBy("shingle").agg(F.min(F.struct(F.xxhash64("set_id"), "set_id")).alias("pivot"),
                                          F.count(F.lit(1)).alias("sets"), F.bool_or("leads").alias("led"))
              .where("sets > 1 and led").select("shingle", F.col("pivot.set_id").alias("region")))
    return rare.join(pivots, "shingle").groupBy("region", "set_id", "n").agg(F.bool_or("leads").alias("leads"))


def _join_large(members: DataFrame, sets: DataFrame, similarity: Fraction, region_shingles: int) -> DataFrame:
    """Links (a, b) of regions too large for one task; ``members`` has region, set_id, n and leads.

    Each turn takes pivots among the sets outside their region's largest
    component and compares them with all of the region, in parts.  A region
    is done when every set outside has been a pivot, or those that lead if all
    that lead have been one.  Another component can become the largest, so what
    lies outside is told anew each turn.
    """
    spark = members.sparkSession
    by_region = W.partitionBy("region")
    parts = F.ceil(F.sum("n").over(by_region) / region_shingles).cast("long")
    left = materialize(members.withColumn("parts", parts).withColumn("used", F.lit(False)).withColumn("open", F.col("leads")))
    links = spark.createDataFrame([], "a long, b long")
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(table: pa.Table) -> pa.Table:
        ids, pivot = table["set_id"].to_numpy(), table["pivot"].to_numpy(zero_copy_only=False).astype(bool)
        own = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        sizes = np.array(list(map(len, own)))
        everything, found = np.concatenate(own), []
        starts = np.cumsum(sizes) - sizes
        for at in np.flatnonzero(pivot):
            place = np.minimum(np.searchsorted(own[at], everything), sizes[at] - 1)
            common = np.add.reduceat((own[at][place] == everything).astype(np.int64), starts)
            near = common * similarity.denominator >= (sizes + sizes[at] - common) * similarity.numerator
            found += [(ids[at], x) for x in ids[near & ~pivot | near & (np.arange(len(ids)) > at)] if x != ids[at]]
        return pa.Table.from_arrays(list(map(pa.array, np.array(found, np.int64).reshape(-1, 2).T.copy())), schema=schema)

    while True:
        turn = F.row_number().over(by_region.orderBy(F.xxhash64("set_id")))
        pivots = materialize(left.where("open").withColumn("turn", turn).where(F.col("turn") <= REGION_PIVOTS)
                             .select("region", "set_id", "parts"))
        if pivots.isEmpty():
            return links
        rows = left.select("region", "set_id", F.pmod(F.xxhash64("set_id"), "parts").alias("part"),
                           F.lit(False).alias("pivot"))
        copies = pivots.select("region", "set_id", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"),
                               F.lit(True).alias("pivot"))
        found = (rows.unionByName(copies).join(sets.select("set_id", "shingles"), "set_id")
                 .groupBy("region", "part").applyInArrow(compare, "a long, b long"))
        links = materialize(links.unionByName(found).distinct())
        groups = connected_components(links).withColumnRenamed("node", "set_id")
        placed = left.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
        main = placed.groupBy("region").agg(F.mode("component").alias("main"))
        now = pivots.select("region", "set_id", F.lit(True).alias("now"))
        placed = placed.join(main, "region").join(now, ["region", "set_id"], "left").withColumn(
            "used", F.col("used") | F.col("now").isNotNull())
        # Sets that don't lead only have links with those that do, and these can lie in the main component.
        waiting = F.bool_or(F.col("leads") & ~F.col("used")).over(by_region)
        left = materialize(placed.select(
            "region", "set_id", "n", "leads", "parts", "used",
            (~F.col("used") & (F.col("component") != F.col("main")) & waiting).alias("open")))


def similar_sets(sets: DataFrame, similarity: Fraction = SIMILARITY, region_shingles: int = REGION_SHINGLES) -> DataFrame:
    """Links (a, b) that connect the components of ``sets`` (set_id, n, shingles)."""
    members = materialize(regions(sets, similarity))
    sizes = members.groupBy("region").agg((F.sum("n") > region_shingles).alias("large"))
    sized = materialize(members.join(sizes, "region"))
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def join(table: pa.Table) -> pa.Table:
        links = region_links(table["set_id"].to_numpy(), [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]],
                             table["leads"].to_numpy(), similarity)
        return pa.Table.from_arrays(list(map(pa.array, np.array(links, np.int64).reshape(-1, 2).T.copy())), schema=schema)

    links = (sized.where("not large").select("region", "set_id", "leads").join(sets.select("set_id", "shingles"), "set_id")
             .groupBy("region").applyInArrow(join, "a long, b long"))
    large = sized.where("large").select("region", "set_id", "n", "leads")
    if large.isEmpty():
        return links
    return links.unionByName(_join_large(large, sets, similarity, region_shingles))


def near_duplicates(docs: DataFrame, similarity: Fraction = SIMILARITY, n: int = SHINGLE_WORDS,
                    region_shingles: int = REGION_SHINGLES) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Two documents are linked when their sets of ``n``-word shingles have a
    Jaccard similarity of at least ``similarity``; component_id is the
    smallest doc_id reachable by links, the document's own included.  A text
    of fewer words has all of them as its one shingle.

    Null texts and texts without words have no shingles and no links.  Rows
    that repeat a text are linked like copies.  Rows without doc_id keep a
    null component and link nothing.
    """
    known = materialize(profiles(docs, n))
    up, down = similarity.numerator, similarity.denominator
    least = (f"({COMMON.numerator} * (({up} * n_shingles + {down - 1}) div {down}) + {COMMON.denominator - 1})"
             f" div {COMMON.denominator}")
    kinds = ["n_shingles", "k1", "k2"]
    possible = (known.join(candidates(docs, similarity, n), "doc_id").where(f"n_shingles > 0 and shared >= {least}")
                .groupBy(*kinds).agg(F.min("doc_id").alias("set_id")))
    possible = materialize(possible)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), n))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(map(len, sets)), pa.int64()),
                                              pa.array([x.tobytes() for x in sets], pa.binary())],
                                             ["set_id", "n", "shingles"])

    texts = (docs.select(F.col("doc_id").alias("set_id"), "text").join(possible, "set_id", "left_semi")
             .dropDuplicates(["set_id"]))
    sets = materialize(texts.mapInArrow(keep, "set_id long, n long, shingles binary").where("n > 0"))
    groups = connected_components(similar_sets(sets, similarity, region_shingles))
    named = possible.join(groups, F.col("set_id") == F.col("node"), "left").select(
        *kinds, F.coalesce("component", "set_id").alias("component"))
    return known.join(named, kinds, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def first_of_each(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` with one document, that of the smallest doc_id, left of every group.

    Rows without doc_id are left out, and of rows that repeat one, one stays.
    """
    first = near_duplicates(docs, **options).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
