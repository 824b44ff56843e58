"""Data quality reports over the landed line tables.

They read every line table once and use only grouping, so repeated or bad
lines that make up a large share of a table are collapsed map-side before
any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.functions import columns as C
from campuslake.functions.columns import day_key
from campuslake.operators.joins import bounded_broadcast
from campuslake.sources.catalog import DetailSource
from campuslake.sources.raw import parse_lines, read_raw, with_object_flag
from campuslake.sources import specs as S
from campuslake.sources.specs import LINE_TABLES, RAW_SCHEMAS
from campuslake.sources.tables import union_all

LANDED_TABLES = ["member_logs", "answer_log", "cart_log", "course_pay_log"]


def _labelled(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A line table with ``source_table``, ``log`` and ``landed`` (NULL where absent)."""
    df = read_raw(spark, root, table)
    names = RAW_SCHEMAS[table].fieldNames()
    return df.select(
        F.lit(table).alias("source_table"),
        (F.col("log") if "log" in names else F.lit(None).cast("string")).alias("log"),
        (F.col("landed") if "landed" in names else F.lit(None).cast("string")).alias("landed"),
        "line",
    )


def bad_lines(spark: SparkSession, root: str, tables: list[str] | None = None) -> DataFrame:
    """Distinct bad lines (not one JSON object) per table, log and landing day, with repeat counts."""
    frames = []
    for t in tables or LINE_TABLES:
        flagged = with_object_flag(_labelled(spark, root, t))
        frames.append(flagged.where(~F.col("is_object")).drop("is_object"))
    return (
        union_all(frames)
        .groupBy("source_table", "log", "landed", "line")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Object lines that landed after their own day, per table, log, day and landing day."""
    frames = []
    for t in LANDED_TABLES:
        parsed = parse_lines(_labelled(spark, root, t), ["dt"])
        frames.append(
            parsed.where(F.col("j").isNotNull())
            .select("source_table", "log", F.col("j.dt").alias("dt"), "landed")
            .where(F.col("dt").isNotNull() & (F.col("dt") < F.col("landed")))
        )
    late = union_all(frames).groupBy("source_table", "log", "dt", "landed").agg(F.count(F.lit(1)).alias("late_lines"))
    return late.select(
        "source_table", "log", "dt", "landed",
        F.datediff(day_key(F.col("landed")), day_key(F.col("dt"))).cast("int").alias("days_late"),
        "late_lines",
    )


def duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines delivered more than once within a table and log (landing day ignored).

    Only 32-byte SHA-256 digests are shuffled to find repeated lines; the
    text is then fetched and recounted for lines whose digest repeats, so
    the result is exact even if two different lines shared a digest.
    """
    frames = [_labelled(spark, root, t).drop("landed") for t in LINE_TABLES]
    lines = union_all(frames).withColumn("digest", F.unhex(F.sha2(F.col("line"), 256)))
    repeated = (
        lines.groupBy("source_table", "log", "digest")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.col("source_table").alias("r_table"), F.col("log").alias("r_log"), F.col("digest").alias("r_digest"))
    )
    key = (
        (F.col("source_table") == F.col("r_table"))
        & F.col("log").eqNullSafe(F.col("r_log"))
        & (F.col("digest") == F.col("r_digest"))
    )
    candidates = lines.join(bounded_broadcast(repeated), key, "left_semi")
    counted = candidates.groupBy("source_table", "log", "line").agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1)


# Each checked fact column with its dimension: the dimension's table and key, and what a row must find to be in the dimension.
MEMBER_KEYS = {
    ("dwd_member", "ad_id"): ("dwd_base_ad", "adid"),
    ("dwd_member_regtype", "websiteid"): ("dwd_base_website", "siteid"),
    ("dwd_pcentermempaymoney", "vip_id"): ("dwd_vip_level", "vip_id"),
}
ANSWERS = "dwd_qz_member_paper_question"
DAILY_KEYS = {
    (ANSWERS, "chapterid"): ("dwd_qz_chapter", {"chapterlistid": "dwd_qz_chapter_list", "chapterid": "dwd_qz_point"}),
    (ANSWERS, "sitecourseid"): ("dwd_qz_site_course", {"courseid": ("dwd_qz_course", "dwd_qz_course_edusubject")}),
    (ANSWERS, "majorid"): ("dwd_qz_major", {"siteid": "dwd_qz_website", "businessid": "dwd_qz_business"}),
    (ANSWERS, "paperviewid"): ("dwd_qz_paper_view", {"paperid": "dwd_qz_paper"}),
    (ANSWERS, "questionid"): ("dwd_qz_question", {"questypeid": "dwd_qz_question_type"}),
    ("dwd_course_shopping_cart", "courseid"): ("dwd_sale_course", {}),
}


def _dimension_keys(src: DetailSource) -> DataFrame:
    """Every key that a dimension holds: ``fact_table, key_column, key_dt, dn, value``."""

    def keys(fact: tuple[str, str], rows: DataFrame, key: str, dt: Column) -> DataFrame:
        return rows.select(F.lit(fact[0]).alias("fact_table"), F.lit(fact[1]).alias("key_column"), dt.alias("key_dt"), "dn", F.col(key).alias("value"))

    frames = [keys(fact, src.table(table), key, F.lit("")) for fact, (table, key) in MEMBER_KEYS.items()]
    for fact, (table, needs) in DAILY_KEYS.items():
        rows = src.table(table)
        for column, others in needs.items():
            for other in [others] if isinstance(others, str) else others:
                found = src.table(other)
                if other == "dwd_qz_point":  # only points with a question are in the chapter dimension
                    found = found.join(src.table("dwd_qz_point_question"), ["pointid", "dt", "dn"], "left_semi")
                rows = rows.join(found, [column, "dt", "dn"], "left_semi")
        frames.append(keys(fact, rows, fact[1], F.col("dt")))
    return union_all(frames).distinct()


def dimension_gaps(src: DetailSource) -> DataFrame:
    """Facts whose keys match no dimension row, per fact table, key column, day and site.

    Each fact gives one row for each of its keys.  These are counted per
    distinct value before they meet the dimensions, so the join sees a few rows
    for each dimension key whatever the number of facts, and all keys are
    audited by one join.
    """
    columns: dict[str, list[str]] = {}
    for table, column in [*MEMBER_KEYS, *DAILY_KEYS]:
        columns.setdefault(table, []).append(column)
    frames = []
    for table, keys in columns.items():
        each = F.explode(F.array(*[F.struct(F.lit(k).alias("key_column"), F.col(k).alias("value")) for k in keys])).alias("key")
        frames.append(src.table(table).select(F.lit(table).alias("fact_table"), "dt", "dn", each).select("fact_table", "key.key_column", "dt", "dn", "key.value"))
    counted = union_all(frames).groupBy("fact_table", "key_column", "dt", "dn", "value").agg(F.count("*").alias("n"))
    daily = F.col("fact_table").isin(*{table for table, _ in DAILY_KEYS})
    keyed = counted.withColumn("key_dt", F.when(daily, F.col("dt")).otherwise(""))
    known = _dimension_keys(src).withColumn("known", F.lit(True))
    matched = keyed.join(known, ["fact_table", "key_column", "key_dt", "dn", "value"], "left")
    missing = F.col("known").isNull()
    return matched.groupBy("fact_table", "key_column", "dt", "dn").agg(
        F.sum("n").alias("num_rows"), F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("unmatched"),
        F.count_if(missing & F.col("value").isNotNull()).alias("missing_keys"),
    )


# Tables that land as a full copy every day.
DAILY_COPIES = [name for name in [*S.QUIZ_TABLES, *S.SALES_TABLES] if not S.SPECS[name].lands]
# Changes with every copy, so it is no part of a record.
_COPY_MARKS = ("dt", "dn", "creator", "createtime")


def dimension_copies(src: DetailSource) -> DataFrame:
    """Rows of all daily copies as ``table, dn, record, dt``; a record lists its columns as text."""
    frames = []
    for name in DAILY_COPIES:
        columns = [F.col(c).cast("string") for c in S.SPECS[name].schema.names if c not in _COPY_MARKS]
        frames.append(src.table(name).select(F.lit(name).alias("table"), "dn", F.array(*columns).alias("record"), "dt"))
    return union_all(frames)


# How the typed columns read a text that is neither missing nor empty.
_TYPED_READERS = {
    S.LONG: C.as_bigint,
    S.LONG_OR_NULL: C.as_bigint,
    S.MONEY: C.as_decimal,
    S.SCORE: C.as_score,
    S.SCORE_OR_ZERO: C.as_score,
    S.TIMESTAMP: C.as_timestamp,
}


def _known_fields(spark: SparkSession, table: str) -> DataFrame:
    """The fields that the detail tables read from ``table``: log, field and the rule of its column."""
    rules = {}
    for spec in S.SPECS.values():
        if spec.source == table:
            for column in spec.columns:
                for name in (column.name, *column.json_keys):
                    rules.setdefault((spec.log, name), column.rule)
    rows = [(log, name, rule) for (log, name), rule in rules.items()]
    return spark.createDataFrame(rows, "known_log string, known_field string, rule string")


def _last_values(fields: Column) -> Column:
    """Entries of a parsed line with one entry for each key: the last, where a line repeats a key."""
    entries, keys = F.map_entries(fields), F.array_distinct(F.map_keys(fields))
    last = F.transform(keys, lambda k: F.element_at(F.filter(entries, lambda e: e["key"] == k), -1))
    return F.when(F.size(keys) == F.size(entries), entries).otherwise(last)


def _last_value(fields: Column, key: str) -> Column:
    return F.get(F.filter(F.reverse(F.map_entries(fields)), lambda e: e["key"] == key), F.lit(0))["value"]


def log_fields(spark: SparkSession, root: str) -> DataFrame:
    """For every field of every log: lines that have it, empty and unreadable values, first and last day.

    ``known`` tells whether a detail table reads the field.  ``unreadable``
    counts values that the typed column of a known field turns into NULL.
    A source that renames a field or changes its format shows up as an
    unknown field, a field whose last day has passed, or unreadable values.
    """
    frames = []
    for table in LINE_TABLES:
        lines = parse_lines(_labelled(spark, root, table).drop("landed"), None).where(F.col("j").isNotNull())
        fields = lines.select(
            "source_table", "log",
            C.exact_text(_last_value(F.col("j"), "dt"), F.col("line"), "dt").alias("dt"),
            F.explode(_last_values(F.col("j"))).alias("e"),
        ).select("source_table", "log", "dt", F.col("e.key").alias("field"), F.col("e.value").alias("value"))
        # A few hundred rows at most, whatever lands.
        known = F.broadcast(_known_fields(spark, table))
        same = F.col("log").eqNullSafe(F.col("known_log")) & (F.col("field") == F.col("known_field"))
        frames.append(fields.join(known, same, "left"))
    rule, value = F.col("rule"), F.col("value")
    empty = value.isNull() | (value == "")
    unreadable = F.lit(False)
    for name, read in _TYPED_READERS.items():
        unreadable = F.when(rule == name, read(value).isNull()).otherwise(unreadable)
    # Spark sorts all rows of an aggregation that takes the least or greatest text, so the days come last, from a few counts each.
    per_day = union_all(frames).groupBy("source_table", "log", "field", rule.isNotNull().alias("known"), "dt").agg(
        F.count(F.lit(1)).alias("num_lines"),
        F.count_if(empty).alias("empty_values"),
        F.count_if(~empty & unreadable).alias("unreadable"),
    )
    return per_day.groupBy("source_table", "log", "field", "known").agg(
        *[F.sum(name).alias(name) for name in ("num_lines", "empty_values", "unreadable")],
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    )
