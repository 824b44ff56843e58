"""The warehouse jobs: load, model and report layers for one day.

Each job takes the landed input root and the warehouse output root as
arguments, writes its tables below the output root, and returns one summary
row per table and partition it wrote: ``(table, dt, dn, num_rows)`` counted
from the stored table after the write.  Every write replaces what it covers
(whole dimension tables, or the ``dt``/``dn`` partitions present), so running
a job twice leaves the same tables and summary as running it once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuslake.operators import history as H
from campuslake.plans import members as M
from campuslake.plans import quizzes as Q
from campuslake.plans import sales as SL
from campuslake.sources import snapshots
from campuslake.sources import specs as S
from campuslake.sources.catalog import LandedLogs, Warehouse
from campuslake.sources.ingest import parse_log
from campuslake.sources.raw import read_raw, table_path
from campuslake.sources.tables import (
    REPLACE_PARTITIONS,
    REPLACE_WHOLE,
    count_partitions,
    partition_rows,
    read_table,
    table_location,
    write_table,
)

HISTORY_TABLE = "dws_member_zipper"
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("paymoney", T.DecimalType(20, 4)),
        T.StructField("vip_level", T.StringType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("end_time", T.StringType()),
        T.StructField("dn", T.StringType()),
    ]
)


# ---------------------------------------------------------------------------
# Load layer: landed logs -> typed detail tables.
# ---------------------------------------------------------------------------


def store_details(
    spark: SparkSession, landed_root: str, out_root: str, tables: list[str], codec: str = "snappy", landed: Column | None = None
) -> None:
    """Parse and store the named detail tables; facts only from the lines that ``landed`` selects."""
    for name in tables:
        spec = S.SPECS[name]
        lines = read_raw(spark, landed_root, spec.source)
        if spec.lands and landed is not None:
            lines = lines.where(landed)
        rows = parse_log(lines, spec, keep=("landed",) if spec.lands else ())
        write_table(rows, out_root, name, spec.stored_by, REPLACE_WHOLE if spec.replace_whole else REPLACE_PARTITIONS, codec)


def load_details(spark: SparkSession, landed_root: str, out_root: str, tables: list[str], codec: str = "snappy") -> DataFrame:
    """Parse and store the named detail tables; summary of every partition written."""
    store_details(spark, landed_root, out_root, tables, codec)
    return count_partitions(detail_rows(spark, out_root, tables))


def detail_rows(spark: SparkSession, out_root: str, tables: list[str]) -> list[DataFrame]:
    """The rows to count of each stored detail table."""
    return [partition_rows(spark, out_root, n, S.SPECS[n].schema) for n in tables]


def member_detail_load(spark: SparkSession, landed_root: str, out_root: str, codec: str = "snappy") -> DataFrame:
    """Load the six member logs into typed, masked detail tables."""
    return load_details(spark, landed_root, out_root, S.MEMBER_TABLES, codec)


def quiz_detail_load(spark: SparkSession, landed_root: str, out_root: str, codec: str = "snappy") -> DataFrame:
    """Load the seventeen quiz logs into typed detail tables."""
    return load_details(spark, landed_root, out_root, S.QUIZ_TABLES, codec)


def sales_detail_load(spark: SparkSession, landed_root: str, out_root: str, codec: str = "snappy") -> DataFrame:
    """Load the course, payment and cart logs into typed detail tables."""
    return load_details(spark, landed_root, out_root, S.SALES_TABLES, codec)


def sales_bucketed_load(
    spark: SparkSession, landed_root: str, out_root: str, database: str = "campuslake", codec: str = "snappy"
) -> DataFrame:
    """Load courses, and payments and carts into copies bucketed and sorted by order id."""
    src = LandedLogs(spark, landed_root)
    write_table(src.table("dwd_sale_course"), out_root, "dwd_sale_course", ("dt", "dn"), REPLACE_PARTITIONS, codec)
    rows = detail_rows(spark, out_root, ["dwd_sale_course"])
    for base, copy in SL.BUCKETED_TABLES.items():
        SL.write_bucketed(spark, src.table(base), database, base, table_location(out_root, copy), codec)
        rows.append(partition_rows(spark, out_root, copy, S.SPECS[base].schema))
    return count_partitions(rows)


# ---------------------------------------------------------------------------
# Model layer.
# ---------------------------------------------------------------------------


def current_history(spark: SparkSession, landed_root: str, out_root: str) -> DataFrame:
    """The newest stored history snapshot, or the landed history before the first merge."""
    latest = snapshots.latest_snapshot(spark, table_location(out_root, HISTORY_TABLE))
    if latest is None:
        return read_raw(spark, landed_root, "member_zipper")
    return spark.read.schema(HISTORY_SCHEMA).parquet(latest)


def history_rows(spark: SparkSession, out_root: str) -> DataFrame:
    """The rows to count of the newest history snapshot."""
    latest = snapshots.latest_snapshot(spark, table_location(out_root, HISTORY_TABLE))
    if latest is None:
        return spark.createDataFrame([], "table string, dt string, dn string")
    hist = spark.read.schema(HISTORY_SCHEMA).parquet(latest)
    return hist.select(F.lit(HISTORY_TABLE).alias("table"), F.lit(None).cast("string").alias("dt"), "dn")


def member_model_build(
    spark: SparkSession, landed_root: str, out_root: str, day: str, codec: str = "snappy"
) -> DataFrame:
    """Write the day's member wide table and merge the day into the spending/VIP history."""
    member_wide_build(spark, out_root, day, codec)
    merge_history_day(spark, landed_root, out_root, day, codec)
    return count_partitions(member_model_rows(spark, out_root, day))


def member_wide_build(spark: SparkSession, out_root: str, day: str, codec: str = "snappy") -> None:
    """Write the day's member wide table."""
    write_table(M.member_wide(Warehouse(spark, out_root), day), out_root, "dws_member", ("dt", "dn"), REPLACE_PARTITIONS, codec)


def write_history(spark: SparkSession, history: DataFrame, out_root: str, codec: str = "snappy") -> str:
    """Store ``history`` as the newest snapshot of the spending/VIP history and return its place."""
    target = snapshots.next_snapshot(spark, table_location(out_root, HISTORY_TABLE))
    history.hint("rebalance", "dn").write.option("compression", codec).partitionBy("dn").parquet(target)
    return target


def merge_history_day(spark: SparkSession, landed_root: str, out_root: str, day: str, codec: str = "snappy") -> str:
    """Merge the day's payments into the spending/VIP history and return the new snapshot."""
    stored = current_history(spark, landed_root, out_root)
    return write_history(spark, M.member_history(Warehouse(spark, out_root), stored, day), out_root, codec)


def history_repair(spark: SparkSession, landed_root: str, out_root: str, codec: str = "snappy") -> DataFrame:
    """Replace the stored spending/VIP history by a sound one; ``repaired`` marks the rows of mended histories."""
    repaired = H.repair_history(current_history(spark, landed_root, out_root))
    target = write_history(spark, repaired, out_root, codec)
    return spark.read.schema(repaired.schema).parquet(target).select(*repaired.columns)


def member_model_rows(spark: SparkSession, out_root: str, day: str) -> list[DataFrame]:
    """The rows to count of the day's member wide table and of the history."""
    return [partition_rows(spark, out_root, "dws_member", member_wide_schema(), day), history_rows(spark, out_root)]


def member_wide_schema() -> T.StructType:
    """Schema of the stored member wide table."""
    types = {
        "uid": T.LongType(), "ad_id": T.LongType(), "paymoney": T.DecimalType(20, 4), "siteid": T.LongType(),
        "site_delete": T.LongType(), "vip_id": T.LongType(),
    }
    return T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in M.WIDE_COLUMNS])


def quiz_dimension_tables() -> dict[str, tuple]:
    return {
        "dws_qz_chapter": (Q.dim_chapter, Q.DIM_CHAPTER_COLUMNS),
        "dws_qz_course": (Q.dim_course, Q.DIM_COURSE_COLUMNS),
        "dws_qz_major": (Q.dim_major, Q.DIM_MAJOR_COLUMNS),
        "dws_qz_paper": (Q.dim_paper, Q.DIM_PAPER_COLUMNS),
        "dws_qz_question": (Q.dim_question, Q.DIM_QUESTION_COLUMNS),
    }


# Stored answers that one task joins with their dimensions.
ANSWERS_PART = 20_000


def quiz_model_build(spark: SparkSession, out_root: str, day: str, codec: str = "snappy") -> DataFrame:
    """Write the day's five quiz dimensions and the answer detail wide table (fan-out kept)."""
    src = Warehouse(spark, out_root)
    schemas = {}
    stored = {}
    for name, (build, _cols) in quiz_dimension_tables().items():
        df = build(src, day)
        schemas[name] = df.schema
        write_table(df, out_root, name, ("dt", "dn"), REPLACE_PARTITIONS, codec)
        # The answer detail joins the dimension as stored for the day.
        stored[name.replace("dws_qz_", "")] = (
            read_table(spark, out_root, name, df.schema).where(F.col("dt") == day).select(*df.columns)
        )
    # A day's narrow answers lie in few files, but each becomes a wide row or several.  What
    # one task makes of them for a site is sorted as a whole before it is written.
    answers = src.table("dwd_qz_member_paper_question").where(F.col("dt") == day).count()
    detail = Q.user_paper_detail(src, day, dims=stored, parts=1 + answers // ANSWERS_PART)
    schemas["dws_user_paper_detail"] = detail.schema
    write_table(detail, out_root, "dws_user_paper_detail", ("dt", "dn"), REPLACE_PARTITIONS, codec)
    return count_partitions([partition_rows(spark, out_root, n, s, day) for n, s in schemas.items()])


SALES_STRATEGIES = ("plain", "salted", "broadcast", "bucketed")


def check_strategy(strategy: str) -> None:
    """Raise an error for a join strategy that does not exist."""
    if strategy not in SALES_STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; choose one of {', '.join(SALES_STRATEGIES)}")


def sales_model_build(
    spark: SparkSession, landed_root: str, out_root: str, day: str, strategy: str = "plain", database: str = "campuslake", codec: str = "snappy"
) -> DataFrame:
    """Load what has landed and write the day's sales detail with the chosen join strategy.

    All strategies leave the same table.  An unknown one is refused before anything is written.
    """
    check_strategy(strategy)
    if strategy == "bucketed":
        sales_bucketed_load(spark, landed_root, out_root, database, codec)
    else:
        sales_detail_load(spark, landed_root, out_root, codec)
    return sales_detail_build(spark, out_root, day, strategy, database, codec)


def sales_detail_build(
    spark: SparkSession,
    out_root: str,
    day: str,
    strategy: str = "plain",
    database: str = "campuslake",
    codec: str = "snappy",
) -> DataFrame:
    """Write the day's sales detail from the stored detail tables with the chosen join strategy."""
    check_strategy(strategy)
    src = Warehouse(spark, out_root)
    if strategy == "plain":
        detail = SL.sales_detail(src, day)
    elif strategy == "salted":
        detail = SL.sales_detail_salted(src, day)
    elif strategy == "broadcast":
        detail = SL.sales_detail_broadcast(src, day)
    else:
        for base, copy in SL.BUCKETED_TABLES.items():
            SL.register_bucketed(spark, database, base, table_location(out_root, copy))
        detail = SL.sales_detail_bucketed(spark, src, database, day)
    write_table(detail, out_root, "dws_salecourse_detail", ("dt", "dn"), REPLACE_PARTITIONS, codec)
    return count_partitions([partition_rows(spark, out_root, "dws_salecourse_detail", detail.schema, day)])


# ---------------------------------------------------------------------------
# Report layer.
# ---------------------------------------------------------------------------


def member_report_build(spark: SparkSession, out_root: str, day: str, codec: str = "snappy") -> DataFrame:
    """Write the day's seven member reports from one read of the wide table."""
    wide = read_table(spark, out_root, "dws_member", member_wide_schema()).where(F.col("dt") == day)
    needed = sorted({*M.COUNT_REPORTS.values(), "uid", "register", "appregurl", "regsourcename", "adname",
                     "sitename", "vip_level", "paymoney", "memberlevel", "dn"})
    wide = wide.select(*needed).persist(StorageLevel.MEMORY_AND_DISK)
    reports = {name: M.members_by(wide, col, day) for name, col in M.COUNT_REPORTS.items()}
    reports["ads_register_top3memberpay"] = M.top3_paying_members(wide, day)
    try:
        for name, df in reports.items():
            sort = ["memberlevel", "rownum"] if name == "ads_register_top3memberpay" else None
            write_table(df, out_root, name, ("dt", "dn"), REPLACE_PARTITIONS, codec, sort_by=sort)
    finally:
        wide.unpersist()
    return count_partitions([partition_rows(spark, out_root, n, df.schema, day) for n, df in reports.items()])


QUIZ_REPORTS = [
    "ads_paper_avgtimeandscore",
    "ads_paper_maxdetail",
    "ads_top3_userdetail",
    "ads_low3_userdetail",
    "ads_paper_scoresegment_user",
    "ads_user_paper_detail",
    "ads_user_question_detail",
]


# Columns of the answer detail that the quiz reports read.
QUIZ_REPORT_COLUMNS = [
    "userid", "paperviewid", "paperviewname", "chaptername", "pointname", "sitecoursename", "coursename", "majorname", "shortname",
    "papername", "score", "spendtime", "questionid", "user_question_answer", "dt", "dn",
]


def quiz_report_build(spark: SparkSession, out_root: str, day: str, codec: str = "none") -> DataFrame:
    """Write the day's seven quiz reports from one read of the answer detail (uncompressed files)."""
    stored = spark.read.parquet(table_location(out_root, "dws_user_paper_detail"))
    detail_schema = T.StructType(
        [f for f in stored.schema.fields if f.name not in ("dt", "dn")]
        + [T.StructField("dt", T.StringType()), T.StructField("dn", T.StringType())]
    )
    detail = (
        read_table(spark, out_root, "dws_user_paper_detail", detail_schema)
        .where(F.col("dt") == day)
        .select(*QUIZ_REPORT_COLUMNS)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    reports = {
        "ads_paper_avgtimeandscore": (Q.paper_avg_score_time(detail, day), None),
        "ads_paper_maxdetail": (Q.paper_score_range(detail, day), None),
        "ads_top3_userdetail": (Q.paper_top3_users(detail), None),
        "ads_low3_userdetail": (Q.paper_bottom3_users(detail), None),
        "ads_paper_scoresegment_user": (Q.paper_band_users(detail, day), ["paperviewid", "score_segment"]),
        "ads_user_paper_detail": (Q.paper_pass_rate(detail, day), None),
        "ads_user_question_detail": (Q.question_error_rate(detail, day), ["errcount"]),
    }
    try:
        for name, (df, sort) in reports.items():
            write_table(df, out_root, name, ("dt", "dn"), REPLACE_PARTITIONS, codec, sort_by=sort)
    finally:
        detail.unpersist()
    return count_partitions([partition_rows(spark, out_root, n, df.schema, day) for n, (df, _s) in reports.items()])


# ---------------------------------------------------------------------------
# The daily entry point.
# ---------------------------------------------------------------------------

DAILY_STEPS = [
    "member_detail_load",
    "quiz_detail_load",
    "sales_detail_load",
    "member_model_build",
    "quiz_model_build",
    "sales_detail",
    "member_report_build",
    "quiz_report_build",
]


def warehouse_daily_run(
    spark: SparkSession, landed_root: str, out_root: str, day: str, codec: str = "snappy", strategy: str = "broadcast", database: str = "campuslake"
) -> DataFrame:
    """Run every layer of the three subject areas for ``day``, resuming after a stop.

    ``strategy`` chooses how the sales detail is joined (see :mod:`campuslake.plans.sales`).

    A finished step leaves a marker below ``<out_root>/_runs/<day>`` that
    names the landed files it covered; a restart skips marked steps, and runs
    them again once more lines have landed.  Steps are idempotent, so a step that was
    interrupted before its marker is simply run again.  The summary is read
    from the stored tables, so it is the same whether steps ran or were
    skipped.
    """
    check_strategy(strategy)
    landed = snapshots.files_mark(spark, [table_path(landed_root, name) for name in S.RAW_SCHEMAS])
    runs = table_location(out_root, f"_runs/{day}/{landed}")

    def sales_step(strategy: str) -> None:
        if strategy == "bucketed":
            sales_bucketed_load(spark, landed_root, out_root, database, codec)
        sales_detail_build(spark, out_root, day, strategy, database, codec)

    actions = {
        "member_detail_load": lambda: member_detail_load(spark, landed_root, out_root, codec),
        "quiz_detail_load": lambda: quiz_detail_load(spark, landed_root, out_root, codec),
        "sales_detail_load": lambda: sales_detail_load(spark, landed_root, out_root, codec),
        "member_model_build": lambda: member_model_build(spark, landed_root, out_root, day, codec),
        "quiz_model_build": lambda: quiz_model_build(spark, out_root, day, codec),
        "sales_detail": lambda: sales_step(strategy),
        "member_report_build": lambda: member_report_build(spark, out_root, day, codec),
        "quiz_report_build": lambda: quiz_report_build(spark, out_root, day),
    }
    for step in DAILY_STEPS:
        marker = f"{runs}/{step}.done"
        if snapshots.exists(spark, marker):
            continue
        actions[step]()
        snapshots.mark_done(spark, marker, f"{step} {day}\n")
    return daily_summary(spark, out_root, day)


def daily_summary(spark: SparkSession, out_root: str, day: str) -> DataFrame:
    """Summary rows of every table the daily run writes, read from the stored tables."""
    rows = detail_rows(spark, out_root, S.MEMBER_TABLES + S.QUIZ_TABLES + S.SALES_TABLES)
    rows += member_model_rows(spark, out_root, day)
    for name in list(quiz_dimension_tables()) + ["dws_user_paper_detail", "dws_salecourse_detail"]:
        rows.append(_stored_rows(spark, out_root, name, day))
    for name in list(M.COUNT_REPORTS) + ["ads_register_top3memberpay"] + QUIZ_REPORTS:
        rows.append(_stored_rows(spark, out_root, name, day))
    return count_partitions(rows)


def _stored_rows(spark: SparkSession, out_root: str, name: str, day: str) -> DataFrame:
    stored = spark.read.parquet(table_location(out_root, name))
    schema = T.StructType(
        [f for f in stored.schema.fields if f.name not in ("dt", "dn")]
        + [T.StructField("dt", T.StringType()), T.StructField("dn", T.StringType())]
    )
    return partition_rows(spark, out_root, name, schema, day)
