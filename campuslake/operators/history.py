"""Versioned history of a running total (slowly changing dimension, type 2).

A history row is one version of a key valid over ``[start_time, end_time)``;
its ``paymoney`` is the running total up to that version and its
``vip_level`` the level of that day.  The merge recovers each version's own
amount (total minus the previous total), replaces or adds the day being
merged, and recomputes totals and end dates, so replaying a day or loading
days out of order gives the same history as loading them in order.

Everything runs as window functions partitioned by the key, with no per-key
Python.  When the day's keys are few enough to broadcast, the history rows
of all other keys pass straight through without a shuffle and only the
touched keys are regrouped; otherwise history and increment are merged in
one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuslake.functions.columns import OPEN_END
from campuslake.operators.joins import DEFAULT_BROADCAST_BYTES, fits

TOTAL = "decimal(20,4)"
HISTORY_COLUMNS = ["uid", "paymoney", "vip_level", "start_time", "end_time", "dn"]


def stored_total(text: Column) -> Column:
    """Stored running total text as a decimal (NULL when unreadable)."""
    return text.cast("string").try_cast(TOTAL)


def merge_history(
    history: DataFrame,
    increment: DataFrame,
    keys: tuple[str, ...] = ("uid", "dn"),
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Merge one day's increment into a stored history (see :func:`merge_all`).

    When the day's keys take at most ``max_broadcast_bytes`` they are broadcast:
    history rows of other keys then stream to the output without any
    shuffle, and only the touched keys' versions are regrouped.  Beyond the
    bound the whole history is merged in one shuffle.
    """
    k = list(keys)
    touched_keys = increment.select(*k).distinct()
    if not fits(touched_keys, max_broadcast_bytes):
        return merge_all(history, increment, keys)
    on = [history[c].eqNullSafe(F.col(f"_t_{c}")) for c in k]
    cond = on[0]
    for c in on[1:]:
        cond = cond & c
    marks = F.broadcast(touched_keys.select(*[F.col(c).alias(f"_t_{c}") for c in k]))
    untouched = history.join(marks, cond, "left_anti").select(
        *k, _stored_paymoney(F.col("paymoney")), "vip_level", "start_time", F.col("end_time").cast("string").alias("end_time")
    ).select(*HISTORY_COLUMNS)
    touched = history.join(marks, cond, "left_semi")
    return untouched.unionByName(merge_all(touched, increment, keys))


def _stored_paymoney(text: Column) -> Column:
    return stored_total(text).cast(TOTAL).alias("paymoney")


def merge_all(history: DataFrame, increment: DataFrame, keys: tuple[str, ...] = ("uid", "dn")) -> DataFrame:
    """Merge one day's increment into a stored history.

    ``history`` has the history columns with ``paymoney`` as stored (text or
    decimal).  ``increment`` has one row per key for the day: ``paymoney``
    (that day's amount), ``vip_level`` and ``start_time`` (the day as
    ``yyyy-MM-dd``).  Keys absent from the increment keep their stored rows
    unchanged, repeats included; keys present get one version per distinct
    start date with recomputed running totals and end dates.
    """
    k = list(keys)
    stored = history.select(
        *k,
        "start_time",
        F.col("end_time").cast("string").alias("end_time"),
        "vip_level",
        stored_total(F.col("paymoney")).alias("stored_paymoney"),
        F.coalesce(stored_total(F.col("paymoney")), F.lit(0).cast(TOTAL)).alias("total"),
        F.lit(None).cast(TOTAL).alias("amount"),
        F.lit(0).alias("src"),
    )
    fresh = increment.select(
        *k,
        "start_time",
        F.lit(OPEN_END).alias("end_time"),
        "vip_level",
        F.lit(None).cast(TOTAL).alias("stored_paymoney"),
        F.lit(None).cast(TOTAL).alias("total"),
        F.coalesce(F.col("paymoney").cast(TOTAL), F.lit(0).cast(TOTAL)).alias("amount"),
        F.lit(1).alias("src"),
    )
    by_key = Window.partitionBy(*k)
    in_order = by_key.orderBy("start_time", "end_time", "total", "src")
    previous_total = F.last("total", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    versions = (
        stored.unionByName(fresh)
        .withColumn("touched", F.max("src").over(by_key))
        .withColumn("row_id", F.row_number().over(in_order))
        .withColumn(
            "amount",
            F.when(F.col("src") == 1, F.col("amount")).otherwise(
                F.col("total") - F.coalesce(previous_total, F.lit(0).cast(TOTAL))
            ),
        )
    )
    # The day being merged replaces any stored version that starts on it.
    versions = versions.withColumn(
        "merged_day", F.max(F.when(F.col("src") == 1, F.col("start_time"))).over(by_key)
    ).where((F.col("touched") == 0) | (F.col("src") == 1) | (F.col("start_time") != F.col("merged_day")))
    # Untouched rows keep their own group (row_id); touched ones merge per start date.
    grouped = versions.groupBy(
        *k, "start_time", F.when(F.col("touched") == 1, F.lit(0)).otherwise(F.col("row_id")).alias("grp")
    ).agg(
        F.max("touched").alias("touched"),
        F.sum("amount").alias("amount"),
        F.max("vip_level").alias("vip_level"),
        F.first("stored_paymoney").alias("stored_paymoney"),
        F.first("end_time").alias("end_time"),
    )
    running = Window.partitionBy(*k).orderBy("start_time", "grp")
    touched = F.col("touched") == 1
    return grouped.select(
        *k,
        F.when(
            touched, F.sum("amount").over(running.rowsBetween(Window.unboundedPreceding, 0))
        ).otherwise(F.col("stored_paymoney")).cast(TOTAL).alias("paymoney"),
        "vip_level",
        "start_time",
        F.when(touched, F.coalesce(F.lead("start_time").over(running), F.lit(OPEN_END)))
        .otherwise(F.col("end_time"))
        .alias("end_time"),
    ).select(*HISTORY_COLUMNS)


def history_from_increments(increments: DataFrame, keys: tuple[str, ...] = ("uid", "dn")) -> DataFrame:
    """Build a history from per-day increments with no stored state.

    ``increments`` has one row per key and day: ``paymoney`` (the day's
    amount), ``vip_level`` and ``start_time``.  Each becomes a version whose
    total is the running sum up to that day and whose end is the next day.
    """
    k = list(keys)
    running = Window.partitionBy(*k).orderBy("start_time")
    return increments.select(
        *k,
        F.sum(F.coalesce(F.col("paymoney"), F.lit(0)).cast(TOTAL))
        .over(running.rowsBetween(Window.unboundedPreceding, 0))
        .cast(TOTAL)
        .alias("paymoney"),
        "vip_level",
        "start_time",
        F.coalesce(F.lead("start_time").over(running), F.lit(OPEN_END)).alias("end_time"),
    ).select(*HISTORY_COLUMNS)


def repair_history(history: DataFrame, keys: tuple[str, ...] = ("uid", "dn")) -> DataFrame:
    """A sound history: one version valid on any date from each key's first start on.

    A stored history is sound if no start repeats, each version ends where the
    next one starts and the last is open.  Otherwise versions that share a
    start become one, with the last one's running total and the highest level,
    and all end dates are set anew.  ``repaired`` tells the two apart.
    Unreadable totals count 0.
    """
    k = list(keys)
    versions = history.select(
        *k, "start_time", F.col("end_time").cast("string").alias("end_time"), "vip_level",
        F.coalesce(stored_total(F.col("paymoney")), F.lit(0)).cast(TOTAL).alias("paymoney"),
    )
    following = F.lead("start_time").over(Window.partitionBy(*k).orderBy("start_time", "end_time", "paymoney"))
    broken = following.eqNullSafe(F.col("start_time")) | ~F.col("end_time").eqNullSafe(F.coalesce(following, F.lit(OPEN_END)))
    marked = versions.withColumn("broken", broken).withColumn("repaired", F.max("broken").over(Window.partitionBy(*k)))
    # A sound history has one version for each start, which this leaves as it is.
    merged = marked.groupBy(*k, "start_time", "repaired").agg(
        F.max(F.struct("end_time", "paymoney")).alias("last"), F.max("vip_level").alias("vip_level")
    )
    ends = F.coalesce(F.lead("start_time").over(Window.partitionBy(*k).orderBy("start_time")), F.lit(OPEN_END))
    return merged.select(*k, "start_time", ends.alias("end_time"), F.col("last.paymoney").alias("paymoney"), "vip_level", "repaired")


def history_as_of(history: DataFrame, date: str, keys: tuple[str, ...] = ("uid", "dn")) -> DataFrame:
    """The version of each key valid on ``date`` (``yyyy-MM-dd``).

    Among overlapping versions the latest start wins, then the highest
    total.  A partial-aggregating ``max`` over a struct picks it without a
    window sort.
    """
    k = list(keys)
    valid = history.where((F.col("start_time") <= date) & (F.col("end_time") > date))
    best = F.max(
        F.struct(
            F.col("start_time"),
            stored_total(F.col("paymoney")).alias("paymoney"),
            F.col("vip_level"),
        )
    ).alias("v")
    return valid.groupBy(*k).agg(best).select(*k, "v.paymoney", "v.vip_level", "v.start_time")


def level_changes(history: DataFrame, keys: tuple[str, ...] = ("uid", "dn")) -> DataFrame:
    """Consecutive version pairs of each key whose level differs (NULL is a value)."""
    k = list(keys)
    ordered = Window.partitionBy(*k).orderBy("start_time", "end_time", "paymoney", "vip_level")
    versions = history.select(*k, "start_time", "end_time", F.col("paymoney").cast("string"), "vip_level").distinct()
    paired = versions.select(
        *k,
        F.lag("vip_level").over(ordered).alias("from_level"),
        F.col("vip_level").alias("to_level"),
        (F.row_number().over(ordered) > 1).alias("has_previous"),
    )
    return paired.where(F.col("has_previous") & ~F.col("from_level").eqNullSafe(F.col("to_level")))
