"""Mixing documents of several sources to target weights.

Every document gets a hash-random place in its source.  Ranges of that place
are summed first and the sums accumulated, so only the one range in which a
source's budget ends has to look at single documents, however large the
source is.  Everything is DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmetrics.session import materialize

WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
# Mean number of documents in a range of the random order.
RANGE_DOCS = 2_000

_WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    """Words of a text: runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """(source, source_size, docs, target) from one row per source (source, source_size, docs).

    Sources in code point order, null last, get the weights in turn.  They
    share the total size by weight; a share stops at ``max_epochs`` times its
    source's size and the excess goes to the others by weight.  With sources
    ordered by cap over weight, a source is capped exactly when its cap over
    weight is at most the level that the remaining size gives the remaining
    weights.  The windows see one row per source.
    """
    order = W.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    cap = max_epochs * F.col("source_size")
    filling = W.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(W.unboundedPreceding, -1)
    onwards = filling.rowsBetween(0, W.unboundedFollowing)
    everything = filling.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    level = left / F.sum("weight").over(onwards)
    levels = ranked.withColumn("level", level).withColumn("full", cap / F.col("weight") <= F.col("level"))
    # The first source that isn't full sets the level of all that follow.
    common = F.min(F.when(~F.col("full"), F.struct(cap / F.col("weight"), "level"))).over(
        W.partitionBy())["level"]
    return levels.select(
        "source", "source_size", "docs",
        F.when(F.col("full"), cap).otherwise(F.col("weight") * common).cast("double").alias("target"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
        seed: int = 0) -> DataFrame:
    """How many words of each document the mixture takes.

    ``docs`` has doc_id, text and source.  One row per document: doc_id,
    source, size (words), source_size, target and taken.  A source's
    documents are repeated in whole epochs; the last, partial epoch goes
    through them in hash-random order and ends inside the document at which
    the source's target, rounded to a word, is reached.  The order depends
    only on seed, doc_id and text, so reruns agree.

    Null or empty texts have size 0 and take 0.  A null source is a source of
    its own, ordered last.  Repeated rows count each; an empty table gives no
    rows.
    """
    place = F.xxhash64(F.lit(seed), "doc_id", F.length("text"))
    # Three steps read these few columns, so the texts are read once for them.
    sized = materialize(docs.select("doc_id", "source", n_words(F.col("text")).alias("size"), place.alias("place")))
    targets = source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs")),
        weights, max_epochs)
    budget = F.round("target").cast("long")
    targets = targets.select(
        "source", "source_size", "target", F.ceil(F.col("docs") / RANGE_DOCS).alias("ranges"),
        F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).alias("epochs"),
        F.when(F.col("source_size") > 0, budget % F.col("source_size")).otherwise(0).alias("rest"))
    # One small row per source: Spark broadcasts it when its measured size allows.
    unit = F.shiftrightunsigned("place", 11) / F.lit(float(1 << 53))
    ranged = (sized.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
              .drop("_source").withColumn("range", F.floor(unit * F.col("ranges"))))
    by_source = W.partitionBy("source").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    ends = (ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size"), F.first("rest").alias("rest"))
            .withColumn("passed", F.coalesce(F.sum("range_size").over(by_source), F.lit(0)))
            .where((F.col("passed") < F.col("rest")) & (F.col("passed") + F.col("range_size") >= F.col("rest")))
            .select(F.col("source").alias("_source"), F.col("range").alias("last_range"), "passed"))
    placed = ranged.join(ends, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    inside = F.col("range") == F.col("last_range")
    columns = ["doc_id", "source", "size", "source_size", "target"]
    epochs = F.col("epochs") * F.col("size")
    whole = placed.where(~F.coalesce(inside, F.lit(False))).select(
        *columns, (epochs + F.when(F.col("range") < F.col("last_range"), F.col("size")).otherwise(0)).alias("taken"))
    order = W.partitionBy("source").orderBy("place", "doc_id", "size").rowsBetween(W.unboundedPreceding, -1)
    left = F.col("rest") - F.col("passed") - F.coalesce(F.sum("size").over(order), F.lit(0))
    cut = placed.where(inside).select(
        *columns, (epochs + F.greatest(F.lit(0), F.least(F.col("size"), left))).alias("taken"))
    return whole.unionByName(cut)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixture itself: every document as often as ``mix`` takes it, with the columns of ``docs``.

    A document taken in part comes once more with its leading words only.
    Needs doc_id to tell documents apart; of rows that repeat one, all are
    repeated alike.  Documents without words, or without doc_id, are left out.
    """
    taken = (mix(docs, **options).where("taken > 0").groupBy("doc_id")
             .agg(F.max("taken").alias("taken"), F.max("size").alias("size")))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    copies = (rows.join(taken, rows["row.doc_id"] == taken["doc_id"])
              .withColumn("copy", F.explode(F.expr("sequence(1L, ceil(taken / size))"))))
    # What is left for this copy; words are cut out with the white space that follows them.
    rest = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    parts = F.split(F.regexp_replace("row.text", r"\A[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    lead = F.array_join(F.slice(parts, F.lit(1), F.greatest(rest, F.lit(1)).cast("int")), "")
    text = F.when(rest < F.col("size"), lead).otherwise(F.col("row.text"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return copies.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
