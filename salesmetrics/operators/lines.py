"""The current state of the delivered fact table.

Invoice lines arrive as versions: a file piece may be delivered twice
(identical rows) and a line may come again later with another quantity
and revenue (a correction).  The current line of a key
(invoice_id, line_no) is its version with the latest ``ingested_at``;
rows equal in (invoice_id, line_no, ingested_at) are copies of one row.
Nearly every report starts from ``current_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.schema import LINE_KEY

VERSION_KEY = LINE_KEY + ["ingested_at"]


def current_lines(lines: DataFrame) -> DataFrame:
    """One row per (invoice_id, line_no): the version with the latest ingested_at.

    One grouping by line key, so the fact table is shuffled once.  Its partial
    step reduces the versions and copies that a scan task sees to one row per
    key, so even a row delivered millions of times reaches the shuffle a few
    times.  Columns the caller does not select are pruned down to the scan.
    """
    rest = [c for c in lines.columns if c not in VERSION_KEY]
    latest = lines.groupBy(*LINE_KEY).agg(F.max("ingested_at").alias("ingested_at"),
                                          *[F.max_by(c, "ingested_at").alias(c) for c in rest])
    return latest.select(*lines.columns)
