"""Every job as a function of ``(spark, landed_root)`` returning a DataFrame.

These are the entry points a scheduler or a notebook calls.  Daily jobs take
an optional ``day`` (``yyyyMMdd``); jobs that write tables write them below
:func:`output_root`, a folder of the session's warehouse named after the
input root, so two inputs never share tables.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from campuslake import __version__
from campuslake.operators.versions import versions_of
from campuslake.plans import forecast as FC
from campuslake.plans import journeys as J
from campuslake.plans import members as M
from campuslake.plans import layers as P
from campuslake.plans import quality as QL
from campuslake.plans import quizzes as Q
from campuslake.plans import refresh as R
from campuslake.plans import sales as SL
from campuslake.session import checkpoint_dir, warehouse_dir
from campuslake.sources.catalog import LandedLogs, Warehouse
from campuslake.sources.ingest import ingest
from campuslake.sources.raw import read_raw
from campuslake.sources.raw import table_path as table_path_of
from campuslake.sources.specs import SPECS
from campuslake.sources.tables import REPLACE_WHOLE, read_table, table_location, write_table

# Day the daily jobs run for when no day is given: the first landed day.
DEFAULT_DAY = "20260601"
# Landing day of the refresh when none is given: the first that also brings late lines.
DEFAULT_LANDING_DAY = "20260602"
# Date the history is read as of when none is given: the eve of the first landed day.
DEFAULT_AS_OF = "2026-05-31"
SALES_TABLE = "dws_salecourse_detail"


def output_root(spark: SparkSession, landed_root: str) -> str:
    """Warehouse folder for tables derived from ``landed_root`` by this library version.

    Taken from the session setting ``spark.campuslake.output`` when present,
    else from the session's SQL warehouse folder.
    """
    base = spark.conf.get("spark.campuslake.output", None) or warehouse_dir(spark)
    # Named after the input and the library version, so tables written by an
    # older version are never mistaken for finished steps of this one.
    key = f"{landed_root.rstrip('/')}|{__version__}"
    tag = hashlib.sha1(key.encode("utf-8")).hexdigest()[:12]
    return f"{base.rstrip('/')}/campuslake_{tag}"


def run_root(spark: SparkSession, landed_root: str) -> str:
    """A new folder for the tables of one run, so that jobs side by side never replace each other's files."""
    return f"{output_root(spark, landed_root)}_{uuid.uuid4().hex[:12]}"


def _src(spark: SparkSession, root: str) -> LandedLogs:
    return LandedLogs(spark, root)


def _stored(
    spark: SparkSession, root: str, table: str, rows: DataFrame, codec: str = "snappy", sort_by: list[str] | None = None,
    partition_by: tuple[str, ...] = ("dt", "dn"),
) -> DataFrame:
    """Write ``rows`` as partitions of ``table`` in a folder of this run, and return what is stored."""
    out = run_root(spark, root)
    write_table(rows, out, table, partition_by, codec=codec, sort_by=sort_by)
    return read_table(spark, out, table, rows.schema).select(*rows.columns)


# ----------------------------------------------------------------- ingest


def _loaded(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Load one detail table in a folder of this run, and return what is stored."""
    out = run_root(spark, root)
    P.store_details(spark, root, out, [table])
    return Warehouse(spark, out).table(table)


def ingest_base_website(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "dwd_base_website")


def ingest_member(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "dwd_member")


def ingest_member_regtype(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "dwd_member_regtype")


def ingest_base_ad(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "dwd_base_ad")


def ingest_member_payment(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "dwd_pcentermempaymoney")


def ingest_vip_level(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "dwd_vip_level")


def ingest_qz_chapter(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "dwd_qz_chapter")


def ingest_qz_chapter_list(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "dwd_qz_chapter_list")


def ingest_qz_point(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "dwd_qz_point")


def ingest_qz_point_question(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "dwd_qz_point_question")


def ingest_qz_site_course(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "dwd_qz_site_course")


def ingest_qz_course(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "dwd_qz_course")


def ingest_qz_course_edusubject(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "dwd_qz_course_edusubject")


def ingest_qz_website(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "dwd_qz_website")


def ingest_qz_major(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "dwd_qz_major")


def ingest_qz_business(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "dwd_qz_business")


def ingest_qz_paper_view(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "dwd_qz_paper_view")


def ingest_qz_center_paper(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "dwd_qz_center_paper")


def ingest_qz_paper(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "dwd_qz_paper")


def ingest_qz_center(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "dwd_qz_center")


def ingest_qz_question(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "dwd_qz_question")


def ingest_qz_question_type(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "dwd_qz_question_type")


def ingest_qz_answer(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "dwd_qz_member_paper_question")


def ingest_sale_course(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "dwd_sale_course")


def ingest_course_pay(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "dwd_course_pay")


def ingest_course_shopping_cart(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "dwd_course_shopping_cart")


# ---------------------------------------------------------------- quality


def bad_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Bad lines of all seven line tables, stored as a quarantine table partitioned by source table."""
    bad = QL.bad_lines(spark, root)
    out = run_root(spark, root)
    write_table(bad, out, "quarantine_bad_lines", ("source_table",), REPLACE_WHOLE)
    stored = spark.read.schema(bad.schema).parquet(table_location(out, "quarantine_bad_lines"))
    return stored.select(*bad.columns)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return QL.late_arrivals(spark, root)


def duplicate_line_report(spark: SparkSession, root: str) -> DataFrame:
    return QL.duplicate_lines(spark, root)


def log_field_report(spark: SparkSession, root: str) -> DataFrame:
    """How often each field of each log is empty, unreadable or unknown to the warehouse."""
    return QL.log_fields(spark, root)


def dimension_gap_report(spark: SparkSession, root: str) -> DataFrame:
    return QL.dimension_gaps(_src(spark, root))


def dimension_history(spark: SparkSession, root: str) -> DataFrame:
    versions = versions_of(QL.dimension_copies(_src(spark, root)))
    return _stored(spark, root, "dimension_history", versions, partition_by=("table", "dn"))


# ---------------------------------------------------------------- members


def member_wide(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return _stored(spark, root, "dws_member", M.member_wide(_src(spark, root), day))


def member_wide_zero_filled(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return M.member_wide_zero_filled(_src(spark, root), day)


def member_daily_payment(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return M.member_daily_payment(_src(spark, root), day)


def member_history(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    merged = M.member_history(_src(spark, root), read_raw(spark, root, "member_zipper"), day)
    return spark.read.schema(merged.schema).parquet(P.write_history(spark, merged, run_root(spark, root))).select(*merged.columns)


def member_history_backfill(spark: SparkSession, root: str) -> DataFrame:
    return M.member_history_backfill(_src(spark, root))


def member_history_asof(spark: SparkSession, root: str, date: str = DEFAULT_AS_OF) -> DataFrame:
    return M.member_history_asof(read_raw(spark, root, "member_zipper"), date)


def vip_level_changes(spark: SparkSession, root: str) -> DataFrame:
    return M.vip_level_changes(read_raw(spark, root, "member_zipper"))


def _members_by(spark: SparkSession, root: str, column: str, day: str) -> DataFrame:
    report = next(name for name, counted in M.COUNT_REPORTS.items() if counted == column)
    return _stored(spark, root, report, M.members_by(M.member_wide(_src(spark, root), day), column, day))


def members_by_reg_url(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return _members_by(spark, root, "appregurl", day)


def members_by_site(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return _members_by(spark, root, "sitename", day)


def members_by_reg_source(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return _members_by(spark, root, "regsourcename", day)


def members_by_ad(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return _members_by(spark, root, "adname", day)


def members_by_level(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return _members_by(spark, root, "memberlevel", day)


def members_by_vip_level(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return _members_by(spark, root, "vip_level", day)


def top3_paying_members(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    top = M.top3_paying_members(M.member_wide(_src(spark, root), day), day)
    return _stored(spark, root, "ads_register_top3memberpay", top, sort_by=["memberlevel", "rownum"])


def site_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    return M.site_daily_kpis(_src(spark, root))


def member_payment_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return M.member_payment_cohorts(_src(spark, root))


def approx_distinct_payers(spark: SparkSession, root: str) -> DataFrame:
    return M.approx_distinct_payers(_src(spark, root))


# ---------------------------------------------------------------- quizzes


def dim_chapter(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return _stored(spark, root, "dws_qz_chapter", Q.dim_chapter(_src(spark, root), day))


def dim_course(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return _stored(spark, root, "dws_qz_course", Q.dim_course(_src(spark, root), day))


def dim_major(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return _stored(spark, root, "dws_qz_major", Q.dim_major(_src(spark, root), day))


def dim_paper(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return _stored(spark, root, "dws_qz_paper", Q.dim_paper(_src(spark, root), day))


def dim_question(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return _stored(spark, root, "dws_qz_question", Q.dim_question(_src(spark, root), day))


def user_paper_detail(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    with _answer_detail(spark, root, day) as detail:
        return _stored(spark, root, "dws_user_paper_detail", detail)


@contextmanager
def _answer_detail(spark: SparkSession, root: str, day: str) -> Iterator[DataFrame]:
    """The day's answer detail.  Its dimensions are measured and joined, so they are computed once and kept while it is used."""
    src = _src(spark, root)
    dims = {name.removeprefix("dws_qz_"): build(src, day).persist(StorageLevel.MEMORY_AND_DISK) for name, (build, _) in P.quiz_dimension_tables().items()}
    try:
        yield Q.user_paper_detail(src, day, dims=dims)
    finally:
        for dim in dims.values():
            dim.unpersist()


def _quiz_report(
    spark: SparkSession, root: str, day: str, table: str, report: Callable[[DataFrame], DataFrame], sort_by: list[str] | None = None
) -> DataFrame:
    """A report on the day's answer detail, of which only the columns that reports read are kept while it runs."""
    with _answer_detail(spark, root, day) as wide:
        detail = wide.select(*P.QUIZ_REPORT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return _stored(spark, root, table, report(detail), codec="none", sort_by=sort_by)
        finally:
            detail.unpersist()


def paper_avg_score_time(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return _quiz_report(spark, root, day, "ads_paper_avgtimeandscore", lambda detail: Q.paper_avg_score_time(detail, day))


def paper_score_range(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return _quiz_report(spark, root, day, "ads_paper_maxdetail", lambda detail: Q.paper_score_range(detail, day))


def paper_band_users(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return _quiz_report(spark, root, day, "ads_paper_scoresegment_user", lambda detail: Q.paper_band_users(detail, day), ["paperviewid", "score_segment"])


def paper_pass_rate(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return _quiz_report(spark, root, day, "ads_user_paper_detail", lambda detail: Q.paper_pass_rate(detail, day))


def question_error_rate(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return _quiz_report(spark, root, day, "ads_user_question_detail", lambda detail: Q.question_error_rate(detail, day), ["errcount"])


def paper_top3_users(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return _quiz_report(spark, root, day, "ads_top3_userdetail", Q.paper_top3_users)


def paper_bottom3_users(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return _quiz_report(spark, root, day, "ads_low3_userdetail", Q.paper_bottom3_users)


def _answers(spark: SparkSession, root: str) -> DataFrame:
    return ingest(spark, root, "dwd_qz_member_paper_question")


def question_top3_missed(spark: SparkSession, root: str) -> DataFrame:
    return Q.question_top3_missed(_answers(spark, root))


def user_paper_results(spark: SparkSession, root: str) -> DataFrame:
    return Q.user_paper_results(_answers(spark, root))


def chapter_mastery(spark: SparkSession, root: str) -> DataFrame:
    return Q.chapter_mastery(_answers(spark, root))


def approx_paper_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return Q.approx_paper_score_quantiles(_answers(spark, root))


def question_correct_rate_smoothed(spark: SparkSession, root: str) -> DataFrame:
    return Q.question_correct_rate_smoothed(_answers(spark, root))


def paper_time_outliers(spark: SparkSession, root: str, factor: float = 3) -> DataFrame:
    return Q.paper_time_outliers(_answers(spark, root), factor)


def study_sessions(spark: SparkSession, root: str, gap_minutes: float = 30) -> DataFrame:
    return Q.study_sessions(_answers(spark, root), gap_minutes)


def shared_wrong_answers(spark: SparkSession, root: str, least: int = 2) -> DataFrame:
    return Q.shared_wrong_answers(_answers(spark, root), least)


def mistake_review_list(spark: SparkSession, root: str) -> DataFrame:
    return Q.mistake_review_list(_answers(spark, root), ingest(spark, root, "dwd_qz_question"))


# ------------------------------------------------------------------ sales


def sales_detail(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return _stored(spark, root, SALES_TABLE, SL.sales_detail(_src(spark, root), day))


def sales_detail_salted(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return _stored(spark, root, SALES_TABLE, SL.sales_detail_salted(_src(spark, root), day))


def sales_detail_broadcast(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return _stored(spark, root, SALES_TABLE, SL.sales_detail_broadcast(_src(spark, root), day))


def sales_detail_bucketed(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Loads bucketed copies of what has landed, then joins them without a shuffle."""
    out = run_root(spark, root)
    database = out.rsplit("/", 1)[-1]
    P.sales_bucketed_load(spark, root, out, database)
    return _stored(spark, root, SALES_TABLE, SL.sales_detail_bucketed(spark, _src(spark, root), database, day))


def course_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return SL.course_daily_sales(SL.sales_detail(_src(spark, root), None))


def unpaid_orders(spark: SparkSession, root: str) -> DataFrame:
    return SL.unpaid_orders(_src(spark, root))


def orphan_payments(spark: SparkSession, root: str) -> DataFrame:
    return SL.orphan_payments(_src(spark, root))


def hot_course_detection(spark: SparkSession, root: str, share: float = 0.05) -> DataFrame:
    return SL.hot_course_detection(_src(spark, root), share)


def approx_hot_courses(spark: SparkSession, root: str) -> DataFrame:
    return SL.approx_hot_courses(_src(spark, root))


def courses_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return SL.courses_bought_together(_src(spark, root))


def course_revenue(spark: SparkSession, root: str) -> DataFrame:
    return SL.course_revenue(_src(spark, root))


# --------------------------------------------------------- across all areas


def course_recommendations(spark: SparkSession, root: str) -> DataFrame:
    _with_checkpoints(spark, root)
    return J.course_recommendations(_src(spark, root))


def site_course_funnel(spark: SparkSession, root: str) -> DataFrame:
    return J.site_course_funnel(_src(spark, root))


def member_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    return J.member_activity_profile(_src(spark, root))


# ------------------------------------------------------------ warehouse layers


def member_detail_load(spark: SparkSession, root: str) -> DataFrame:
    return P.member_detail_load(spark, root, run_root(spark, root))


def quiz_detail_load(spark: SparkSession, root: str) -> DataFrame:
    return P.quiz_detail_load(spark, root, run_root(spark, root))


def sales_detail_load(spark: SparkSession, root: str) -> DataFrame:
    return P.sales_detail_load(spark, root, run_root(spark, root))


def sales_bucketed_load(spark: SparkSession, root: str) -> DataFrame:
    out = run_root(spark, root)
    return P.sales_bucketed_load(spark, root, out, out.rsplit("/", 1)[-1])


def member_model_build(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    out = run_root(spark, root)
    P.member_detail_load(spark, root, out)
    return P.member_model_build(spark, root, out, day)


def member_report_build(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    out = run_root(spark, root)
    P.member_detail_load(spark, root, out)
    P.member_model_build(spark, root, out, day)
    return P.member_report_build(spark, out, day)


def quiz_model_build(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    out = run_root(spark, root)
    P.quiz_detail_load(spark, root, out)
    return P.quiz_model_build(spark, out, day)


def quiz_report_build(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    out = run_root(spark, root)
    P.quiz_detail_load(spark, root, out)
    P.quiz_model_build(spark, out, day)
    return P.quiz_report_build(spark, out, day)


def sales_model_build(spark: SparkSession, root: str, day: str = DEFAULT_DAY, strategy: str = "plain") -> DataFrame:
    P.check_strategy(strategy)
    out = run_root(spark, root)
    return P.sales_model_build(spark, root, out, day, strategy, database=out.rsplit("/", 1)[-1])


def member_history_repair(spark: SparkSession, root: str) -> DataFrame:
    return P.history_repair(spark, root, run_root(spark, root))


def landing_day_refresh(spark: SparkSession, root: str, landing_day: str = DEFAULT_LANDING_DAY) -> DataFrame:
    """Builds a warehouse of all earlier landing days, then refreshes it with ``landing_day``."""
    out = run_root(spark, root)
    R.build_until(spark, root, out, landing_day)
    return R.landing_day_refresh(spark, root, out, landing_day)


def warehouse_daily_run(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return P.warehouse_daily_run(spark, root, output_root(spark, root), day)


# -------------------------------------------------------------- streaming


def _stream_paths(spark: SparkSession, root: str, job: str) -> tuple[str, str]:
    """Output folder and checkpoint folder of a streaming job over ``root``."""
    out = f"{output_root(spark, root)}/streams/{job}"
    base = checkpoint_dir(spark)
    # The checkpoint belongs to exactly one output folder.
    tag = hashlib.sha1(out.encode("utf-8")).hexdigest()[:16]
    checkpoint = f"{base.rstrip('/')}/campuslake_streams/{tag}" if base else f"{out}/_checkpoint"
    return out, checkpoint


def _await(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


# -------------------------------------------------------------- analytics


def _with_checkpoints(spark: SparkSession, root: str) -> None:
    """Use the cluster's checkpoint folder; only when none is set, one below the output root."""
    if not checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(f"{output_root(spark, root)}/_checkpoints")


def member_spend_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected payments of every member in the coming week, with the error on days held back."""
    _with_checkpoints(spark, root)
    return FC.member_spend_forecast(_src(spark, root))


def course_conversion(spark: SparkSession, root: str) -> DataFrame:
    return SL.course_conversion(SL.sales_detail(_src(spark, root), None))


def member_retention(spark: SparkSession, root: str) -> DataFrame:
    return M.member_retention(_src(spark, root))


def late_payment_matches(spark: SparkSession, root: str) -> DataFrame:
    return SL.late_payment_matches(_src(spark, root))
