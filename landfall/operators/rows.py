"""Keeping rows on a condition computed from expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, with the same columns.

    A plain filter on a derived column is pushed beneath the projection that
    derives it, and the optimizer then substitutes the column's whole
    expression into the filter: a JSON parse or a contract check would run
    again for each reference. Emitting the kept rows through a generator
    (a null array yields no row) evaluates the projection once and leaves
    nothing to push down.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return df.select(F.inline(F.when(condition, F.array(row))))
