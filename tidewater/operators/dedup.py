"""Whole-row deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate(df: DataFrame, ignore: Sequence[str] = (), earliest_by: str | None = None) -> DataFrame:
    """Collapse rows that are equal in every column (NULLs equal).

    With ``ignore``, those columns take no part in the comparison and each
    group keeps the ignored values of its row with the least ``earliest_by``
    (the first load of a row re-sent in later loads). Without a partitioning
    that suits it, this is one aggregation with map-side combining, so a row
    repeated many times never reaches a single task in full.
    """
    if not ignore:
        return df.dropDuplicates()
    if earliest_by is None or earliest_by not in ignore:
        raise ValueError("earliest_by must name one of the ignored columns")
    keys = [c for c in df.columns if c not in ignore]
    # all compare the same values in the same order, so they take one row; structs would have to be sorted
    kept = [F.min_by(c, earliest_by).alias(c) for c in ignore]
    return df.groupBy(*keys).agg(*kept).select(*df.columns)
