"""Presentation helpers: member slices and ordered reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_members(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Rows whose ``col`` is one of ``values`` (a pushed-down IN filter)."""
    return df.where(F.col(col).isin(list(values)))


def ordered_report(df: DataFrame, by: Sequence[tuple[str, str]]) -> DataFrame:
    """Order for reading: each (column, 'asc'|'desc'), NULLs last either way."""
    keys = [F.col(c).asc_nulls_last() if d == "asc" else F.col(c).desc_nulls_last() for c, d in by]
    return df.orderBy(*keys)
