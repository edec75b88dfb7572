"""Small invented documents for the corpus tests."""

import random
import string

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size long, copy string"


def prose(seed: int, n: int) -> str:
    """``n`` invented words, the same for equal seeds."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8))) for _ in range(n))


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """A table of (doc_id, text[, source]) rows, with columns whose names operators use inside."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", len(r[1] or ""), 7, "x") for r in rows]
    return spark.createDataFrame(full, DOCUMENTS).repartition(partitions)


ODD = [(None, "no id at all, but some text"), (1, None), (2, ""), (3, "   \n\t "), (4, "short"), (5, "short"),
       (6, prose(1, 30_000)), (7, prose(1, 30_000)), (7, prose(1, 30_000)), (-8, "é È ß 中文 \x0b x")]
