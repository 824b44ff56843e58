"""Quiz subject area: daily dimensions, the answer detail wide table and quiz reports.

The five dimensions are small per day (they do not grow with answers), so
the star join of the answer fact against them is planned as broadcast hash
joins and the answers are never shuffled for it.  Reports read only the
columns they need from the wide rows, and Catalyst prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campuslake.functions.columns import mean_half_up, ratio_half_up, score_band
from campuslake.operators.joins import DEFAULT_BROADCAST_BYTES, bounded_broadcast, bounded_broadcast_all
from campuslake.operators.ranking import dense_top_rows
from campuslake.operators.rates import two_way_rate
from campuslake.sources.catalog import DetailSource


# Users with the same wrong answer that one task compares with all others who gave it.
USERS_PART = 1000


def _day(src: DetailSource, name: str, day: str) -> DataFrame:
    return src.table(name).where(F.col("dt") == day)


def _on(left_key: str, right_key: str, right_dn: str = "r_dn"):
    return (F.col(left_key) == F.col(right_key)) & (F.col("dn") == F.col(right_dn))


DIM_CHAPTER_COLUMNS = [
    "chapterid", "chapterlistid", "chaptername", "sequence", "showstatus", "status", "chapter_creator",
    "chapter_createtime", "chapter_courseid", "chapternum", "chapterallnum", "outchapterid", "chapterlistname",
    "pointid", "questionid", "questype", "pointname", "pointyear", "chapter", "excisenum", "pointlistid",
    "pointdescribe", "pointlevel", "typelist", "point_score", "thought", "remid", "pointnamelist", "typelistids",
    "pointlist", "dt", "dn",
]


def dim_chapter(src: DetailSource, day: str) -> DataFrame:
    """Chapter x chapter list x knowledge point x point question for ``day``."""
    ch = _day(src, "dwd_qz_chapter", day).select(
        "chapterid", "chapterlistid", "chaptername", "sequence", "showstatus",
        F.col("showstatus").alias("status"), F.col("creator").alias("chapter_creator"),
        F.col("createtime").alias("chapter_createtime"), F.col("courseid").alias("chapter_courseid"),
        "chapternum", "outchapterid", "dt", "dn",
    )
    cl = _day(src, "dwd_qz_chapter_list", day).select(
        F.col("chapterlistid").alias("l_id"), F.col("dn").alias("r_dn"), "chapterallnum", "chapterlistname"
    )
    pt = _day(src, "dwd_qz_point", day).select(
        F.col("chapterid").alias("p_chapterid"), F.col("dn").alias("p_dn"), "pointid", "pointname", "pointyear",
        "chapter", "excisenum", "pointlistid", "pointdescribe", "pointlevel", "typelist",
        F.col("score").alias("point_score"), "thought", "remid", "pointnamelist", "typelistids", "pointlist",
    )
    pq = _day(src, "dwd_qz_point_question", day).select(
        F.col("pointid").alias("q_pointid"), F.col("dn").alias("q_dn"), "questionid", "questype"
    )
    points = pt.join(pq, (F.col("pointid") == F.col("q_pointid")) & (F.col("p_dn") == F.col("q_dn")), "inner")
    out = ch.join(cl, _on("chapterlistid", "l_id"), "inner").join(
        points, (F.col("chapterid") == F.col("p_chapterid")) & (F.col("dn") == F.col("p_dn")), "inner"
    )
    return out.select(*DIM_CHAPTER_COLUMNS)


DIM_COURSE_COLUMNS = [
    "sitecourseid", "siteid", "courseid", "sitecoursename", "coursechapter", "sequence", "status",
    "sitecourse_creator", "sitecourse_createtime", "helppaperstatus", "servertype", "boardid", "showstatus",
    "majorid", "coursename", "isadvc", "chapterlistid", "pointlistid", "courseeduid", "edusubjectid", "dt", "dn",
]


def dim_course(src: DetailSource, day: str) -> DataFrame:
    """Each site course with its course and subject for ``day``."""
    sc = _day(src, "dwd_qz_site_course", day).select(
        "sitecourseid", "siteid", "courseid", "sitecoursename", "coursechapter", "sequence", "status",
        F.col("creator").alias("sitecourse_creator"), F.col("createtime").alias("sitecourse_createtime"),
        "helppaperstatus", "servertype", "boardid", "showstatus", "dt", "dn",
    )
    co = _day(src, "dwd_qz_course", day).select(
        F.col("courseid").alias("c_id"), F.col("dn").alias("r_dn"), "majorid", "coursename", "isadvc",
        "chapterlistid", "pointlistid",
    )
    su = _day(src, "dwd_qz_course_edusubject", day).select(
        F.col("courseid").alias("s_id"), F.col("dn").alias("s_dn"), "courseeduid", "edusubjectid"
    )
    out = sc.join(co, _on("courseid", "c_id"), "inner").join(
        su, (F.col("courseid") == F.col("s_id")) & (F.col("dn") == F.col("s_dn")), "inner"
    )
    return out.select(*DIM_COURSE_COLUMNS)


DIM_MAJOR_COLUMNS = [
    "majorid", "businessid", "siteid", "majorname", "shortname", "status", "sequence", "major_creator",
    "major_createtime", "businessname", "sitename", "domain", "multicastserver", "templateserver",
    "multicastgateway", "multicastport", "dt", "dn",
]


def dim_major(src: DetailSource, day: str) -> DataFrame:
    """Each major with its quiz website and business line for ``day``."""
    ma = _day(src, "dwd_qz_major", day).select(
        "majorid", "businessid", "siteid", "majorname", "shortname", "status", "sequence",
        F.col("creator").alias("major_creator"), F.col("createtime").alias("major_createtime"), "dt", "dn",
    )
    ws = _day(src, "dwd_qz_website", day).select(
        F.col("siteid").alias("w_id"), F.col("dn").alias("r_dn"), "sitename", "domain", "multicastserver",
        "templateserver", "multicastgateway", "multicastport",
    )
    bu = _day(src, "dwd_qz_business", day).select(
        F.col("businessid").alias("b_id"), F.col("dn").alias("b_dn"), "businessname"
    )
    out = ma.join(ws, _on("siteid", "w_id"), "inner").join(
        bu, (F.col("businessid") == F.col("b_id")) & (F.col("dn") == F.col("b_dn")), "inner"
    )
    return out.select(*DIM_MAJOR_COLUMNS)


DIM_PAPER_COLUMNS = [
    "paperviewid", "paperid", "paperviewname", "paperparam", "openstatus", "explainurl", "iscontest",
    "contesttime", "conteststarttime", "contestendtime", "contesttimelimit", "dayiid", "status",
    "paper_view_creator", "paper_view_createtime", "paperviewcatid", "modifystatus", "description", "paperuse",
    "paperdifficult", "testreport", "paperuseshow", "centerid", "sequence", "centername", "centeryear",
    "centertype", "provideuser", "centerviewtype", "stage", "papercatid", "courseid", "paperyear", "suitnum",
    "papername", "totalscore", "chapterid", "chapterlistid", "dt", "dn",
]


def dim_paper(src: DetailSource, day: str) -> DataFrame:
    """Each paper view with its centers (optional) and its paper (required) for ``day``."""
    pv = _day(src, "dwd_qz_paper_view", day).select(
        "paperviewid", "paperid", "paperviewname", "paperparam", "openstatus", "explainurl", "iscontest",
        "contesttime", "conteststarttime", "contestendtime", "contesttimelimit", "dayiid", "status",
        F.col("creator").alias("paper_view_creator"), F.col("createtime").alias("paper_view_createtime"),
        "paperviewcatid", "modifystatus", "description", "paperuse", "paperdifficult", "testreport",
        "paperuseshow", "dt", "dn",
    )
    cp = _day(src, "dwd_qz_center_paper", day).select(
        F.col("paperviewid").alias("cp_id"), F.col("dn").alias("r_dn"), "centerid", "sequence"
    )
    ce = _day(src, "dwd_qz_center", day).select(
        F.col("centerid").alias("ce_id"), F.col("dn").alias("ce_dn"), "centername", "centeryear", "centertype",
        "provideuser", "centerviewtype", "stage",
    )
    pa = _day(src, "dwd_qz_paper", day).select(
        F.col("paperid").alias("pa_id"), F.col("dn").alias("pa_dn"), "papercatid", "courseid", "paperyear",
        "suitnum", "papername", "totalscore", "chapterid", "chapterlistid",
    )
    out = (
        pv.join(cp, _on("paperviewid", "cp_id"), "left")
        .join(ce, (F.col("centerid") == F.col("ce_id")) & (F.col("dn") == F.col("ce_dn")), "left")
        .join(pa, (F.col("paperid") == F.col("pa_id")) & (F.col("dn") == F.col("pa_dn")), "inner")
    )
    return out.select(*DIM_PAPER_COLUMNS)


QUESTION_COLUMNS = [
    "questionid", "parentid", "questypeid", "quesviewtype", "content", "answer", "analysis", "limitminute",
    "score", "splitscore", "status", "optnum", "lecture", "creator", "createtime", "modifystatus", "attanswer",
    "questag", "vanalysisaddr", "difficulty", "quesskill", "vdeoaddr",
]
DIM_QUESTION_COLUMNS = QUESTION_COLUMNS + [
    "viewtypename", "papertypename", "remark", "splitscoretype", "description", "dt", "dn",
]


def dim_question(src: DetailSource, day: str) -> DataFrame:
    """Each question with its question type for ``day``."""
    qu = _day(src, "dwd_qz_question", day).select(*QUESTION_COLUMNS, "dt", "dn")
    qt = _day(src, "dwd_qz_question_type", day).select(
        F.col("questypeid").alias("t_id"), F.col("dn").alias("r_dn"), "viewtypename", "papertypename", "remark",
        "splitscoretype", "description",
    )
    return qu.join(qt, _on("questypeid", "t_id"), "inner").select(*DIM_QUESTION_COLUMNS)


# Columns of the answer detail wide table in stored order.
USER_PAPER_DETAIL_COLUMNS = [
    "userid", "courseid", "questionid", "useranswer", "istrue", "lasttime", "opertype", "paperid", "spendtime",
    "chapterid", "chaptername", "chapternum", "chapterallnum", "outchapterid", "chapterlistname", "pointid",
    "questype", "pointyear", "chapter", "pointname", "excisenum", "pointdescribe", "pointlevel", "typelist",
    "point_score", "thought", "remid", "pointnamelist", "typelistids", "pointlist", "sitecourseid", "siteid",
    "sitecoursename", "coursechapter", "course_sequence", "course_status", "course_creator", "course_createtime",
    "servertype", "helppaperstatus", "boardid", "showstatus", "majorid", "coursename", "isadvc", "chapterlistid",
    "pointlistid", "courseeduid", "edusubjectid", "businessid", "majorname", "shortname", "major_status",
    "major_sequence", "major_creator", "major_createtime", "businessname", "sitename", "domain",
    "multicastserver", "templateserver", "multicastgateway", "multicastport", "paperviewid", "paperviewname",
    "paperparam", "openstatus", "explainurl", "iscontest", "contesttime", "conteststarttime", "contestendtime",
    "contesttimelimit", "dayiid", "paper_status", "paper_view_creator", "paper_view_createtime",
    "paperviewcatid", "modifystatus", "description", "paperuse", "testreport", "centerid", "paper_sequence",
    "centername", "centeryear", "centertype", "provideuser", "centerviewtype", "paper_stage", "papercatid",
    "paperyear", "suitnum", "papername", "totalscore", "question_parentid", "questypeid", "quesviewtype",
    "question_content", "question_answer", "question_analysis", "question_limitminute", "score", "splitscore",
    "lecture", "question_creator", "question_createtime", "question_modifystatus", "question_attanswer",
    "question_questag", "question_vanalysisaddr", "question_difficulty", "quesskill", "vdeoaddr",
    "question_description", "question_splitscoretype", "user_question_answer", "dt", "dn",
]


def user_paper_detail(
    src: DetailSource,
    day: str,
    max_dimension_bytes: int = DEFAULT_BROADCAST_BYTES,
    dims: dict[str, DataFrame] | None = None,
    parts: int | None = None,
) -> DataFrame:
    """Each answer of ``day`` joined with its five dimensions (119 columns).

    Every match multiplies: an answer whose chapter has three point
    questions and whose course has two subjects gives six rows.  Answers
    lacking any dimension are dropped.  ``dims`` may hold already built
    dimensions of the day (keys ``chapter``, ``course``, ``major``,
    ``paper``, ``question``); missing ones are built from ``src``.  With
    ``parts`` the answers are first dealt out to that many tasks.
    """
    dims = dims or {}

    def dim(name: str, build) -> DataFrame:
        return dims[name] if name in dims else build(src, day)

    ans = _day(src, "dwd_qz_member_paper_question", day).select(
        "userid", "paperviewid", "chapterid", "sitecourseid", "questionid", "majorid", "useranswer", "istrue",
        "lasttime", "opertype", "spendtime", "score", F.col("question_answer").alias("user_question_answer"),
        "dt", "dn",
    )
    if parts is not None:
        ans = ans.repartition(parts)
    chap = dim("chapter", dim_chapter).select(
        F.col("chapterid").alias("j2_chapterid"), F.col("dn").alias("j2_dn"), "chaptername", "chapternum",
        "chapterallnum", "outchapterid", "chapterlistname", "pointid", "questype", "pointyear", "chapter",
        "pointname", "excisenum", "pointdescribe", "pointlevel", "typelist", "point_score", "thought", "remid",
        "pointnamelist", "typelistids", "pointlist", "chapterlistid", "pointlistid",
    )
    course = dim("course", dim_course).select(
        F.col("sitecourseid").alias("j3_sitecourseid"), F.col("dn").alias("j3_dn"), "courseid", "siteid",
        "sitecoursename", "coursechapter", F.col("sequence").alias("course_sequence"),
        F.col("status").alias("course_status"), F.col("sitecourse_creator").alias("course_creator"),
        F.col("sitecourse_createtime").alias("course_createtime"), "servertype", "helppaperstatus", "boardid",
        "showstatus", "coursename", "isadvc", "courseeduid", "edusubjectid",
    )
    major = dim("major", dim_major).select(
        F.col("majorid").alias("j4_majorid"), F.col("dn").alias("j4_dn"), "businessid", "majorname",
        "shortname", F.col("status").alias("major_status"), F.col("sequence").alias("major_sequence"),
        "major_creator", "major_createtime", "businessname", "sitename", "domain", "multicastserver",
        "templateserver", "multicastgateway", "multicastport",
    )
    paper = dim("paper", dim_paper).select(
        F.col("paperviewid").alias("j5_paperviewid"), F.col("dn").alias("j5_dn"), "paperid", "paperviewname",
        "paperparam", "openstatus", "explainurl", "iscontest", "contesttime", "conteststarttime",
        "contestendtime", "contesttimelimit", "dayiid", F.col("status").alias("paper_status"),
        "paper_view_creator", "paper_view_createtime", "paperviewcatid", "modifystatus", "description",
        "paperuse", "testreport", "centerid", F.col("sequence").alias("paper_sequence"), "centername",
        "centeryear", "centertype", "provideuser", "centerviewtype", F.col("stage").alias("paper_stage"),
        "papercatid", "paperyear", "suitnum", "papername", "totalscore",
    )
    question = dim("question", dim_question).select(
        F.col("questionid").alias("j6_questionid"), F.col("dn").alias("j6_dn"),
        F.col("parentid").alias("question_parentid"), "questypeid", "quesviewtype",
        F.col("content").alias("question_content"), F.col("answer").alias("question_answer"),
        F.col("analysis").alias("question_analysis"), F.col("limitminute").alias("question_limitminute"),
        "splitscore", "lecture", F.col("creator").alias("question_creator"),
        F.col("createtime").alias("question_createtime"), F.col("modifystatus").alias("question_modifystatus"),
        F.col("attanswer").alias("question_attanswer"), F.col("questag").alias("question_questag"),
        F.col("vanalysisaddr").alias("question_vanalysisaddr"), F.col("difficulty").alias("question_difficulty"),
        "quesskill", "vdeoaddr", F.col("description").alias("question_description"),
        F.col("splitscoretype").alias("question_splitscoretype"),
    )

    def key(a: str, b: str, dn: str):
        return (F.col(a) == F.col(b)) & (F.col("dn") == F.col(dn))

    # The day's dimensions are shipped to every task when their size is
    # within the bound, so the answers are joined where they are read.
    course, chap, major, paper, question = bounded_broadcast_all(
        [course, chap, major, paper, question], max_dimension_bytes
    )
    wide = (
        ans.join(course, key("sitecourseid", "j3_sitecourseid", "j3_dn"), "inner")
        .join(chap, key("chapterid", "j2_chapterid", "j2_dn"), "inner")
        .join(major, key("majorid", "j4_majorid", "j4_dn"), "inner")
        .join(paper, key("paperviewid", "j5_paperviewid", "j5_dn"), "inner")
        .join(question, key("questionid", "j6_questionid", "j6_dn"), "inner")
    )
    return wide.select(*USER_PAPER_DETAIL_COLUMNS)


# ---------------------------------------------------------------------------
# Reports over the answer detail of one day.
# ---------------------------------------------------------------------------


def paper_avg_score_time(detail: DataFrame, day: str) -> DataFrame:
    """Mean score and mean time spent per paper view, rounded half-up to one place."""
    g = detail.groupBy("paperviewid", "paperviewname", "dn").agg(
        F.sum("score").alias("s"), F.count("score").alias("ns"),
        F.sum("spendtime").alias("t"), F.count("spendtime").alias("nt"),
    )
    return g.select(
        "paperviewid", "paperviewname",
        mean_half_up(F.col("s"), F.col("ns"), 1, "decimal(4,1)").alias("avgscore"),
        mean_half_up(F.col("t"), F.col("nt"), 1, "decimal(10,1)").alias("avgspendtime"),
        F.lit(day).alias("dt"), "dn",
    )


def paper_score_range(detail: DataFrame, day: str) -> DataFrame:
    """Highest and lowest score per paper view."""
    return detail.groupBy("paperviewid", "paperviewname", "dn").agg(
        F.max("score").alias("maxscore"), F.min("score").alias("minscore")
    ).select("paperviewid", "paperviewname", "maxscore", "minscore", F.lit(day).alias("dt"), "dn")


def paper_band_users(detail: DataFrame, day: str) -> DataFrame:
    """Comma-joined user ids per paper view and score band, ascending, repeats kept.

    Rows are first counted per user (a partial aggregation), so the list
    built per group holds each user once with a repeat count.
    """
    keys = ["paperviewid", "paperviewname", "score_segment", "dn"]
    per_user = (
        detail.withColumn("score_segment", score_band(F.col("score")))
        .groupBy(*keys, "userid")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    known = F.when(F.col("userid").isNotNull(), F.struct("userid", "n"))
    lists = per_user.groupBy(*keys).agg(F.sort_array(F.collect_list(known)).alias("users"))
    ids = F.transform(F.col("users"), lambda u: F.array_repeat(u["userid"].cast("string"), u["n"].cast("int")))
    return lists.select(
        "paperviewid", "paperviewname", "score_segment",
        F.array_join(F.flatten(ids), ",").alias("userids"),
        F.lit(day).alias("dt"), "dn",
    )


def paper_pass_rate(detail: DataFrame, day: str) -> DataFrame:
    """Pass (> 60) and fail (0..60) counts per paper view and their pass rate; 60 fails."""
    score = F.col("score")
    r = two_way_rate(
        detail,
        ["paperviewid", "paperviewname", "dn"],
        ("unpasscount", (score >= 0) & (score <= 60)),
        ("passcount", score > 60),
        rate_of="passcount",
    )
    return r.select("paperviewid", "paperviewname", "passcount", "unpasscount", "rate", F.lit(day).alias("dt"), "dn")


def question_error_rate(detail: DataFrame, day: str) -> DataFrame:
    """Wrong and right counts per question and their error rate."""
    qa = F.col("user_question_answer")
    r = two_way_rate(detail, ["questionid", "dn"], ("errcount", qa == 0), ("rightcount", qa == 1), rate_of="errcount")
    return r.select("questionid", "errcount", "rightcount", "rate", F.lit(day).alias("dt"), "dn")


_TOP_COLUMNS = [
    "userid", "paperviewid", "paperviewname", "chaptername", "pointname", "sitecoursename", "coursename",
    "majorname", "shortname", "papername", "score", "rk", "dt", "dn",
]


def paper_top3_users(detail: DataFrame) -> DataFrame:
    """Every answer row holding one of its paper view's three highest distinct scores."""
    ranked = dense_top_rows(detail, ["paperviewid"], "score", 3, descending=True, nulls_first=False)
    return ranked.select(*_TOP_COLUMNS)


def paper_bottom3_users(detail: DataFrame) -> DataFrame:
    """Every answer row holding one of its paper view's three lowest distinct scores (NULL lowest)."""
    ranked = dense_top_rows(detail, ["paperviewid"], "score", 3, descending=False, nulls_first=True)
    return ranked.select(*_TOP_COLUMNS)


# ---------------------------------------------------------------------------
# Answer analytics over all days (no dimension join).
# ---------------------------------------------------------------------------


def question_top3_missed(answers: DataFrame) -> DataFrame:
    """The three questions answered wrong most often per day and site."""
    wrong = (
        answers.where((F.col("question_answer") == 0) & F.col("questionid").isNotNull())
        .groupBy("dt", "dn", "questionid")
        .agg(F.count(F.lit(1)).alias("wrong_answers"))
    )
    w = Window.partitionBy("dt", "dn").orderBy(F.col("wrong_answers").desc(), F.col("questionid").asc())
    return (
        wrong.withColumn("rk", F.row_number().over(w))
        .where(F.col("rk") <= 3)
        .select("dt", "dn", "rk", "questionid", "wrong_answers")
    )


def user_paper_results(answers: DataFrame) -> DataFrame:
    """Per user, paper view and day: answers, right answers, time spent and best score."""
    return answers.groupBy("userid", "paperviewid", "dt", "dn").agg(
        F.count(F.lit(1)).alias("answers"),
        F.count_if(F.col("question_answer") == 1).alias("right"),
        F.sum("spendtime").alias("spendtime"),
        F.max("score").alias("best_score"),
    )


def chapter_mastery(answers: DataFrame) -> DataFrame:
    """Per user and chapter over all days: judged answers and the share answered right."""
    judged = answers.where(F.col("question_answer").isin(0, 1))
    g = judged.groupBy("userid", "chapterid", "dn").agg(
        F.count(F.lit(1)).alias("answers"), F.count_if(F.col("question_answer") == 1).alias("right")
    )
    return g.withColumn("rate", ratio_half_up(F.col("right"), F.col("answers")))


def approx_paper_score_quantiles(answers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact score count and approximate median and 90th percentile per paper view and day.

    ``percentile_approx`` returns scores present in the group with a rank
    error of at most n / accuracy, computed with mergeable sketches.
    """
    scored = answers.where(F.col("score").isNotNull())
    return scored.groupBy("paperviewid", "dt", "dn").agg(
        F.count("score").alias("n"),
        F.percentile_approx("score", 0.5, accuracy).cast("decimal(4,1)").alias("p50"),
        F.percentile_approx("score", 0.9, accuracy).cast("decimal(4,1)").alias("p90"),
    )


def question_correct_rate_smoothed(answers: DataFrame, prior_weight: float = 20.0) -> DataFrame:
    """Right-answer rate per question and site shrunk toward the site's overall rate.

    smoothed = (right + w * p) / (answers + w), with p the site's share of
    right answers and w the prior weight.
    """
    judged = answers.where(F.col("question_answer").isin(0, 1))
    site = judged.groupBy(F.col("dn").alias("s_dn")).agg(F.avg(F.col("question_answer").cast("double")).alias("p"))
    per_q = (
        judged.where(F.col("questionid").isNotNull())
        .groupBy("questionid", "dn")
        .agg(F.count(F.lit(1)).alias("answers"), F.count_if(F.col("question_answer") == 1).alias("right"))
    )
    return per_q.join(site, F.col("dn").eqNullSafe(F.col("s_dn")), "inner").select(
        "questionid", "dn", "answers", "right",
        ((F.col("right") + F.lit(prior_weight) * F.col("p")) / (F.col("answers") + F.lit(prior_weight))).alias(
            "smoothed"
        ),
    )


def paper_time_outliers(answers: DataFrame, factor: float = 3) -> DataFrame:
    """Answers that took more than ``factor`` times the median time of their paper view and site.

    A time of 0 is a missing one and is left out.  The median is exact: times
    are counted per distinct value, and running sums of these few counts tell
    which values lie in the middle, so no task sees all answers of a paper view.
    """
    timed = answers.where(F.col("spendtime") > 0)
    counts = timed.groupBy("paperviewid", "dn", "spendtime").agg(F.count("*").alias("n"))
    paper = Window.partitionBy("paperviewid", "dn")
    placed = counts.withColumn("up_to", F.sum("n").over(paper.orderBy("spendtime"))).withColumn("total", F.sum("n").over(paper))
    reaches = lambda place: F.min(F.when(F.col("up_to") >= place, F.col("spendtime")))
    middle = placed.groupBy(F.col("paperviewid").alias("m_view"), F.col("dn").alias("m_dn")).agg(
        ((reaches(F.ceil(F.col("total") / 2)) + reaches(F.floor(F.col("total") / 2) + 1)) / 2.0).cast("double").alias("typical_time")
    )
    same = F.col("paperviewid").eqNullSafe(F.col("m_view")) & F.col("dn").eqNullSafe(F.col("m_dn"))
    return timed.join(bounded_broadcast(middle), same).where(F.col("spendtime") > factor * F.col("typical_time")).select(
        "paperviewid", "dt", "dn", "userid", "questionid", "lasttime", "spendtime", "typical_time"
    )


def mistake_review_list(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Per user, the questions whose latest answer is wrong, with their text as it was on that day.

    Answers are ordered by day, then time, NULL first; if right and wrong ones
    share the latest time, it counts as wrong.  Unknown questions stay, without
    text.
    """
    wrong = F.col("question_answer") == 0
    judged = answers.where(F.col("question_answer").isin(0, 1) & (F.col("userid") != 0) & F.col("questionid").isNotNull())
    latest = judged.groupBy("userid", "questionid", "dn").agg(
        F.count("*").alias("answers"), F.count_if(wrong).alias("wrong_answers"), F.max(F.struct("dt", "lasttime", wrong.alias("wrong"))).alias("last")
    )
    texts = questions.groupBy(F.col("questionid").alias("q_id"), F.col("dt").alias("q_dt"), F.col("dn").alias("q_dn")).agg(
        *[F.max(c).alias(c) for c in ("content", "answer", "analysis")]
    )
    same = (F.col("questionid") == F.col("q_id")) & (F.col("last.dt") == F.col("q_dt")) & (F.col("dn") == F.col("q_dn"))
    return latest.where("last.wrong").join(bounded_broadcast(texts), same, "left").select(
        "userid", "questionid", "dn", "answers", "wrong_answers", F.col("last.dt").alias("last_dt"), F.col("last.lasttime").alias("lasttime"),
        "content", "answer", "analysis",
    )


def study_sessions(answers: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """Each user's answers grouped into sittings, which end where more than ``gap_minutes`` pass without an answer.

    Repeated answer rows count once.  Answers without a valid time or user are left out.
    """
    at = F.col("lasttime").try_cast("timestamp_ntz")
    timed = answers.where((F.col("userid") != 0) & F.col("lasttime").rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$")).distinct().withColumn("at", at).where("at IS NOT NULL")
    user = Window.partitionBy("userid", "dn").orderBy("at")
    pause = F.timestamp_diff("SECOND", F.lag("at").over(user), F.col("at"))
    sittings = timed.withColumn("starts", (F.coalesce(pause, F.lit(0)) > gap_minutes * 60).cast("long"))
    return (
        sittings.withColumn("sitting", F.sum("starts").over(user))
        .groupBy("userid", "dn", "sitting")
        .agg(
            F.min("at").alias("session_start"), F.max("at").alias("session_end"), F.count("*").alias("answers"),
            F.count_if(F.col("question_answer") == 1).alias("right_answers"), F.countDistinct("paperviewid").alias("papers"),
        )
        .drop("sitting")
    )


def shared_wrong_answers(answers: DataFrame, least: int = 2) -> DataFrame:
    """Pairs of users of a site who gave the same wrong answers to at least ``least`` questions.

    Pairs start from equal wrong answers.  A common one is given by many users, so
    its users are dealt into parts, each of which meets all of them in a task of its own.
    Each user then takes along a part as one list, and lists become pairs only where
    all of a user's have come together.
    """
    judged = answers.where((F.col("userid") != 0) & F.col("questionid").isNotNull() & F.col("dn").isNotNull() & F.col("question_answer").isin(0, 1))
    given = F.lower(F.trim("useranswer"))
    wrong = judged.where("question_answer = 0").select("dn", "questionid", given.alias("given"), "userid").where("given != ''").distinct()
    answer = ["dn", "questionid", "given"]
    parts = F.ceil(F.count("*").over(Window.partitionBy(*answer)) / USERS_PART)
    sized = wrong.withColumn("parts", parts)
    dealt = sized.withColumn("part", F.pmod(F.xxhash64("userid"), F.col("parts"))).groupBy(*answer, "part").agg(F.sort_array(F.collect_list("userid")).alias("others"))
    users = sized.select(*answer, "userid", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    higher = F.filter("others", lambda other: other > F.col("userid")).alias("others")
    pairs = (
        users.join(dealt, [*answer, "part"]).select("dn", "userid", "questionid", higher).where(F.size("others") > 0)
        .repartition("dn", "userid").select("dn", "userid", "questionid", F.explode("others").alias("other_userid"))
        .groupBy("dn", "userid", "other_userid").agg(F.countDistinct("questionid").alias("same_wrong")).where(F.col("same_wrong") >= least)
    )
    # Questions of both are looked up for the few reported pairs alone.
    answered = judged.select("dn", "userid", "questionid").distinct()
    theirs = answered.withColumnRenamed("userid", "other_userid")
    common = pairs.join(answered, ["dn", "userid"]).join(theirs, ["dn", "other_userid", "questionid"])
    return common.groupBy("dn", "userid", "other_userid").agg(F.max("same_wrong").alias("same_wrong"), F.count("*").alias("common_questions"))
