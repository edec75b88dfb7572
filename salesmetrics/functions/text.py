"""Unicode-aware text keys that Spark has no built-in for.

Unicode NFKC normalisation and full case folding are done per value in an
Arrow-batched pandas UDF; everything else stays in built-in expressions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _name_key(s: str | None) -> str | None:
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", s).split()).casefold()


def _casefold_trim(s: str | None) -> str | None:
    if s is None:
        return None
    return s.strip().casefold()


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """NFKC form, trimmed, white-space runs made one space, full case folding."""
    return names.map(_name_key, na_action="ignore")


@F.pandas_udf(T.StringType())
def casefold_trim(values: pd.Series) -> pd.Series:
    """Trimmed of white space and fully case-folded."""
    return values.map(_casefold_trim, na_action="ignore")


def normalized_name(c: str | Column) -> Column:
    return name_key(F.col(c) if isinstance(c, str) else c)
