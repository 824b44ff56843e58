"""Per-group top-k without sending a whole group to one task.

``top_rows`` keeps the first k rows of each group by a total order;
Spark plans its rank filter as a window group limit, so each map task forwards
only rows within its own k best before the shuffle.  ``dense_top_rows`` keeps
every row whose value is among the k best distinct values of its group, however
many rows share them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuslake.operators.joins import bounded_broadcast


def top_rows(df: DataFrame, group_cols: list[str], order: list[Column], k: int, rank_col: str = "rownum") -> DataFrame:
    """Rows ranked 1..k (row_number) within each group by ``order``."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def dense_top_rows(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    k: int,
    descending: bool,
    nulls_first: bool,
    rank_col: str = "rk",
) -> DataFrame:
    """Rows whose value has dense rank <= k within its group; adds ``rank_col``.

    Only distinct values are ranked, and rows find their rank by a join, so
    rows that tie stay spread over all tasks.  ``df`` is read more than once.
    """
    value = F.col(value_col)
    if descending:
        order = value.desc_nulls_first() if nulls_first else value.desc_nulls_last()
    else:
        order = value.asc_nulls_first() if nulls_first else value.asc_nulls_last()
    w = Window.partitionBy(*group_cols).orderBy(order)
    keys = [*group_cols, value_col]
    ranked = df.select(*keys).distinct().withColumn(rank_col, F.dense_rank().over(w)).where(F.col(rank_col) <= k)
    limits = bounded_broadcast(ranked.withColumnsRenamed({c: f"_best_{c}" for c in keys}))
    same = [F.col(c).eqNullSafe(F.col(f"_best_{c}")) for c in keys]
    return df.join(limits, same).drop(*[f"_best_{c}" for c in keys])
