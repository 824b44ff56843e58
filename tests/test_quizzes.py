"""Quiz dimensions, answer detail fan-out and quiz reports."""

from decimal import Decimal

import pytest
from comparison import bag_diff, duckdb_for

from campuslake.plans import expected_sql as X
from campuslake.plans import queries as Q
from campuslake.plans import quizzes as QZ

DETAIL = "userid long, paperviewid long, paperviewname string, score decimal(4,1), user_question_answer long, dn string"


def _detail(spark, rows):
    return spark.createDataFrame(
        [(u, p, "pv", Decimal(s) if s is not None else None, qa, "a") for u, p, s, qa in rows], DETAIL
    )


def test_top3_ties_give_more_rows(spark):
    d = _detail(spark, [(1, 1, "90", 1), (2, 1, "90", 1), (3, 1, "80", 1), (4, 1, "70", 1), (5, 1, "60", 1)])
    d = d.selectExpr("*", "'c' chaptername", "'p' pointname", "'s' sitecoursename", "'co' coursename",
                     "'m' majorname", "'sh' shortname", "'pa' papername", "'20260601' dt")
    got = sorted((r.userid, r.rk) for r in QZ.paper_top3_users(d).collect())
    assert got == [(1, 1), (2, 1), (3, 2), (4, 3)]


def test_bottom3_null_ranks_first(spark):
    d = _detail(spark, [(1, 1, None, 1), (2, 1, "10", 1), (3, 1, "20", 1), (4, 1, "30", 1)])
    d = d.selectExpr("*", "'c' chaptername", "'p' pointname", "'s' sitecoursename", "'co' coursename",
                     "'m' majorname", "'sh' shortname", "'pa' papername", "'20260601' dt")
    got = sorted((r.userid, r.rk) for r in QZ.paper_bottom3_users(d).collect())
    assert got == [(1, 1), (2, 2), (3, 3)]


def test_pass_rate_sixty_fails_and_one_sided_groups_vanish(spark):
    d = _detail(spark, [(1, 1, "60", 1), (2, 1, "60.1", 1), (3, 1, "101", 1), (4, 1, "-1", 1), (5, 2, "90", 1)])
    rows = QZ.paper_pass_rate(d.withColumn("spendtime", d.userid), "20260601").collect()
    assert [(r.paperviewid, r.passcount, r.unpasscount, r.rate) for r in rows] == [(1, 2, 1, Decimal("0.67"))]


def test_band_users_sorted_numerically_with_repeats(spark):
    d = _detail(spark, [(10, 1, "5", 1), (2, 1, "6", 1), (2, 1, "7", 1), (None, 1, "8", 1)])
    rows = QZ.paper_band_users(d, "20260601").collect()
    assert [(r.score_segment, r.userids) for r in rows] == [("0-20", "2,2,10")]


def test_error_rate_hand_case(spark):
    rows = [(i, 1, "50", 0) for i in range(29)] + [(100 + i, 1, "50", 1) for i in range(171)] + [(999, 1, "50", 2)]
    d = _detail(spark, rows).withColumn("questionid", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(7))
    out = QZ.question_error_rate(d, "20260601").collect()
    assert [(r.errcount, r.rightcount, r.rate) for r in out] == [(29, 171, Decimal("0.15"))]


def test_detail_has_119_columns(spark, small_root):
    assert len(Q.user_paper_detail(spark, small_root).columns) == 119


@pytest.mark.parametrize(
    "name",
    ["dim_chapter", "dim_course", "dim_major", "dim_paper", "dim_question", "paper_avg_score_time",
     "paper_score_range", "paper_band_users", "paper_pass_rate", "question_error_rate", "paper_top3_users",
     "paper_bottom3_users", "question_top3_missed", "user_paper_results", "chapter_mastery",
     "question_correct_rate_smoothed", "user_paper_detail"],
)
def test_quiz_jobs_match_duckdb(spark, small_root, name):
    missing, extra, _, _ = bag_diff(getattr(Q, name)(spark, small_root), duckdb_for(small_root), X.expected_sql()[name])
    assert not missing and not extra, (missing, extra)


def test_approx_quantiles_within_rank_bound(spark, small_root):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from campuslake.sources.ingest import ingest

    approx = Q.approx_paper_score_quantiles(spark, small_root)
    scores = ingest(spark, small_root, "dwd_qz_member_paper_question").where("score is not null")
    w = Window.partitionBy("paperviewid", "dt", "dn")
    ranked = scores.select("paperviewid", "dt", "dn", "score",
                           F.rank().over(w.orderBy("score")).alias("lo"), F.count("*").over(w).alias("cnt"))
    ranked = ranked.withColumn("hi", F.col("lo") + F.count("*").over(w.partitionBy("paperviewid", "dt", "dn", "score")) - 1)
    for q in (0.5, 0.9):
        col = "p50" if q == 0.5 else "p90"
        joined = approx.join(ranked, ["paperviewid", "dt", "dn"]).where(F.col(col) == F.col("score"))
        target = F.ceil(F.lit(q) * F.col("cnt"))
        tol = F.greatest(F.lit(1), F.col("cnt") * 0.01)
        ok = joined.where((F.col("lo") - tol <= target) & (target <= F.col("hi") + tol)).select(
            "paperviewid", "dt", "dn").distinct().count()
        assert ok == approx.count()
