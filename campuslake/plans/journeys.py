"""Where members, quizzes and sales meet: what one member did in all three areas.

Orders name their members in ``order_log``, and ``course_links`` ties a course
on sale to its quiz course.  Ids hold within a site (``dn``).
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslake.operators.ranking import top_rows
from campuslake.plans.sales import paid_baskets
from campuslake.sources.catalog import DetailSource

ORDER = ["orderid", "dt", "dn"]
MONEY = "decimal(20,4)"
# Owned courses, and similarities, that one task scores at a time.
SCORED_PART = 4_000_000


def site_course_funnel(src: DetailSource) -> DataFrame:
    """Per site, registration day and quiz course: members who registered, answered a question of it and bought it.

    Answers and orders count from the registration day on, so the last day of
    each is all that has to be known of them.
    """
    people = lambda rows, uid="uid": rows.where(f"{uid} != 0 AND dn IS NOT NULL AND dt IS NOT NULL")
    members = people(src.table("dwd_member_regtype")).groupBy("uid", "dn").agg(F.min("dt").alias("registered_dt"))
    registered = members.groupBy("dn", "registered_dt").agg(F.count("*").alias("registered"))

    courses = src.table("dwd_qz_site_course").select("sitecourseid", "dt", "dn", "courseid").where("courseid IS NOT NULL").distinct()
    answered = (
        people(src.table("dwd_qz_member_paper_question"), "userid")
        .groupBy(F.col("userid").alias("uid"), "sitecourseid", "dt", "dn").agg(F.count("*").alias("n"))
        .join(courses, ["sitecourseid", "dt", "dn"])
        .groupBy("uid", "dn", "courseid").agg(F.max("dt").alias("answered_dt"))
    )
    links = src.table("course_link").select("courseid", "dn", "quizcourseid").where("quizcourseid IS NOT NULL").distinct()
    bought = (
        people(src.table("order_member")).select("uid", *ORDER).distinct()
        .join(paid_baskets(src.table("dwd_course_shopping_cart"), src.table("dwd_course_pay")), ORDER)
        .join(links, ["courseid", "dn"])
        .groupBy("uid", "dn", F.col("quizcourseid").alias("courseid")).agg(F.max("dt").alias("bought_dt"))
    )
    return (
        members.join(answered, ["uid", "dn"]).where("answered_dt >= registered_dt")
        .join(bought, ["uid", "dn", "courseid"], "left")
        .groupBy("dn", "registered_dt", "courseid")
        .agg(F.count("*").alias("answered"), F.count_if(F.col("bought_dt") >= F.col("registered_dt")).alias("bought"))
        .join(registered, ["dn", "registered_dt"])
        .select("dn", F.col("registered_dt").alias("dt"), "courseid", "registered", "answered", "bought")
    )


def member_activity_profile(src: DetailSource) -> DataFrame:
    """One row per member and site: payments, quiz answers and course orders, each counted by itself.

    Every fact becomes rows of the same shape with only its own figures filled,
    and one aggregation adds them up, so no fact multiplies another.
    """
    figures = {"join_dt": "string", "paid": MONEY, "answers": "long", "right_answers": "long", "orders": "long", "course_paid": MONEY, "last_dt": "string"}

    def rows(facts: DataFrame, uid: str, **values) -> DataFrame:
        values = {"last_dt": F.col("dt"), **values}
        return facts.select(
            F.col(uid).alias("uid"), "dn", *[values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in figures.items()],
            F.lit("join_dt" in values).alias("member"),
        )

    one = F.lit(1)
    orders = src.table("order_member").where("orderid IS NOT NULL AND dt IS NOT NULL").select("uid", *ORDER).distinct()
    paid = src.table("dwd_course_pay").groupBy(*ORDER).agg(F.sum("paymoney").alias("paymoney"))
    facts = [
        rows(src.table("dwd_member"), "uid", join_dt=F.col("dt")),
        rows(src.table("dwd_pcentermempaymoney"), "uid", paid=F.col("paymoney")),
        rows(src.table("dwd_qz_member_paper_question").where("question_answer IN (0, 1)"), "userid", answers=one, right_answers=F.col("question_answer")),
        rows(orders.join(paid, ORDER, "left"), "uid", orders=one, course_paid=F.col("paymoney")),
    ]
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast(figures[name]).alias(name)
    profiles = reduce(DataFrame.unionAll, facts).where("uid != 0 AND dn IS NOT NULL").groupBy("uid", "dn").agg(
        F.min("join_dt").alias("join_dt"), *[total(name) for name in ("paid", "answers", "right_answers", "orders", "course_paid")],
        F.max("last_dt").alias("last_dt"), F.max("member").alias("member"),
    )
    return profiles.where("member").drop("member")


def _best_scores(places: int):
    """For the buyers and the suggestible courses of one task, each buyer's ``places`` best scores above 0."""

    def score(owned: pa.Table, similar: pa.Table) -> pa.Table:
        uid, course = (owned[name].to_numpy() for name in ("uid", "courseid"))
        order = np.argsort(uid, kind="stable")
        uid, course = uid[order], course[order]
        order = np.argsort(similar["courseid"].to_numpy(), kind="stable")
        given, similarity = (similar[name].to_numpy()[order] for name in ("courseid", "similarity"))
        others, place = np.unique(similar["other"].to_numpy()[order], return_inverse=True)
        first, end = np.searchsorted(given, course), np.searchsorted(given, course, "right")
        own = np.searchsorted(others, course)
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        starts = np.flatnonzero(np.r_[True, uid[1:] != uid[:-1]]) if len(uid) and len(others) else []
        for a, b in zip(starts, [*starts[1:], len(uid)]):
            scores = np.zeros(len(others) + 1)
            for k in range(a, b):
                scores[place[first[k]:end[k]]] += similarity[first[k]:end[k]]
            mine = own[a:b]
            scores[mine[others[np.minimum(mine, len(others) - 1)] == course[a:b]]] = 0
            least = np.partition(scores, -places)[-places] if places < len(scores) else 0
            # Scores that differ by less than the rounding may change places.
            near = np.flatnonzero((scores > 0) & (scores >= least - 2e-6))
            rounded = np.floor(scores[near] * 1e6 + 0.5 + 1e-9) / 1e6
            best = np.lexsort((near, -rounded))[:places]
            best = best[rounded[best] > 0]
            found.append((np.full(len(best), uid[a]), others[near[best]], rounded[best]))
        uids, courses, scores = map(np.concatenate, zip(*found))
        return pa.table({"uid": uids, "courseid": courses, "score": scores})

    return lambda key, owned, similar: (best := score(owned, similar)).append_column("dn", pa.array([key[0].as_py()] * len(best), pa.string()))


def course_recommendations(src: DetailSource, places: int = 5) -> DataFrame:
    """The courses on sale that suit each buyer best, by what people with similar purchases own.

    Two courses are as similar as the buyers who own both are many, relative to
    the buyers of each.  A course's score adds its similarity to all that the
    buyer owns.

    A buyer's courses are similar to very many others, so scores are summed where
    they are made: buyers and suggestible courses are dealt into parts, each
    pair of parts meets in one task, and only its best scores leave it.
    """
    owned = (
        src.table("order_member").where("uid != 0").select("uid", *ORDER)
        .join(paid_baskets(src.table("dwd_course_shopping_cart"), src.table("dwd_course_pay")), ORDER)
        .select("uid", "dn", "courseid").distinct().where("dn IS NOT NULL AND courseid IS NOT NULL").checkpoint()
    )
    owners = owned.groupBy("dn", "courseid").agg(F.count("*").alias("owners"))
    other = lambda rows: rows.withColumnsRenamed({"courseid": "other", "owners": "other_owners"})
    both = owned.join(other(owned), ["uid", "dn"]).where("courseid != other").groupBy("dn", "courseid", "other").agg(F.count("*").alias("both"))
    similar = both.join(owners, ["dn", "courseid"]).join(other(owners), ["dn", "other"]).select(
        "dn", "courseid", "other", (F.col("both") / F.sqrt(F.col("owners") * F.col("other_owners"))).alias("similarity")
    )
    catalogue = src.table("dwd_sale_course").where("courseid IS NOT NULL")
    latest = src.table("dwd_sale_course").groupBy("dn").agg(F.max("dt").alias("dt"))
    on_sale = catalogue.join(latest, ["dn", "dt"], "left_semi").select("dn", F.col("courseid").alias("other")).distinct()
    # No more pairs of courses are similar than there are within purchases, or at all.
    bought = owned.groupBy("uid", "dn").agg(F.count("*").alias("n")).agg(F.sum("n").alias("n"), F.sum(F.col("n") * (F.col("n") - 1)).alias("pairs")).first()
    possible = owners.groupBy("dn").agg(F.count("*").alias("n")).agg(F.sum(F.col("n") * (F.col("n") - 1))).first()[0]
    buyer_parts, course_parts = (1 + (n or 0) // SCORED_PART for n in (bought.n, min(bought.pairs or 0, possible or 0)))
    part = lambda name, parts: F.pmod(F.xxhash64(name), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    buyers = owned.withColumn("buyer_part", part("uid", buyer_parts)).withColumn("course_part", every(course_parts))
    suggestible = similar.join(on_sale, ["dn", "other"], "left_semi").select(
        *[F.col(name).alias(name) for name in similar.columns], part("other", course_parts).alias("course_part"), every(buyer_parts).alias("buyer_part")
    )
    meet = ["dn", "buyer_part", "course_part"]
    scored = buyers.groupBy(*meet).cogroup(suggestible.groupBy(*meet)).applyInArrow(_best_scores(places), "uid long, courseid long, score double, dn string")
    best = top_rows(scored, ["uid", "dn"], [F.col("score").desc(), F.col("courseid")], places, "place")
    return best.select("uid", "dn", "place", "courseid", "score")
