"""Two-way conditional counts and their rate in one aggregation.

Instead of aggregating each side separately and joining the results, both
counts come from one partial-aggregating ``count_if`` pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslake.functions.columns import ratio_half_up


def two_way_rate(
    df: DataFrame,
    group_cols: list[str],
    first: tuple[str, Column],
    second: tuple[str, Column],
    rate_of: str,
    rate_col: str = "rate",
    keep_one_sided: bool = False,
) -> DataFrame:
    """Counts of two conditions per group and ``rate_of / (first + second)``.

    Groups where either count is zero are dropped unless ``keep_one_sided``.
    """
    (a_name, a_cond), (b_name, b_cond) = first, second
    counts = df.groupBy(*group_cols).agg(
        F.count_if(F.coalesce(a_cond, F.lit(False))).alias(a_name),
        F.count_if(F.coalesce(b_cond, F.lit(False))).alias(b_name),
    )
    if not keep_one_sided:
        counts = counts.where((F.col(a_name) > 0) & (F.col(b_name) > 0))
    return counts.withColumn(rate_col, ratio_half_up(F.col(rate_of), F.col(a_name) + F.col(b_name)))
