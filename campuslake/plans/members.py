"""Member subject area: wide table, spending/VIP history and member reports.

All jobs take a :class:`~campuslake.sources.catalog.DetailSource` and a day
``yyyyMMdd`` where the job is daily, and return DataFrames; the layer jobs in
:mod:`campuslake.plans.layers` write them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslake.functions.columns import OPEN_END, day_key, day_to_date_text
from campuslake.operators import history as H
from campuslake.operators.joins import bounded_broadcast
from campuslake.operators.ranking import top_rows
from campuslake.sources.catalog import DetailSource

WIDE_COLUMNS = [
    "uid", "ad_id", "fullname", "iconurl", "lastlogin", "mailaddr", "memberlevel", "password", "paymoney",
    "phone", "qq", "register", "regupdatetime", "unitname", "userip", "zipcode", "appkey", "appregurl",
    "bdp_uuid", "reg_createtime", "isranreg", "regsource", "regsourcename", "adname", "siteid", "sitename",
    "siteurl", "site_delete", "site_createtime", "site_creator", "vip_id", "vip_level", "vip_start_time",
    "vip_end_time", "vip_last_modify_time", "vip_max_free", "vip_min_free", "vip_next_level", "vip_operator",
    "dt", "dn",
]

_MEMBER_PROFILE = [
    "uid", "ad_id", "fullname", "iconurl", "lastlogin", "mailaddr", "memberlevel", "password", "phone", "qq",
    "register", "regupdatetime", "unitname", "userip", "zipcode", "dn",
]


def _joined_members(src: DetailSource, day: str) -> DataFrame:
    """The day's members left-joined to registrations, ads, websites, payments and VIP levels.

    Every join is also on ``dn``; NULL keys never match and repeated rows
    multiply.  Registrations and payments are taken over all days.
    """
    m = src.table("dwd_member").where(F.col("dt") == day).select(*_MEMBER_PROFILE)
    # Registrations and payments cover all days; only rows of the day's
    # members can match, so both are cut to those keys before any shuffle
    # (a map-side semi-join when the day's keys fit the broadcast bound).
    keys = m.where(F.col("uid").isNotNull()).select(F.col("uid").alias("k_uid"), F.col("dn").alias("k_dn")).distinct()
    keys = bounded_broadcast(keys)

    def of_day_members(df: DataFrame) -> DataFrame:
        return df.join(keys, (F.col("uid") == F.col("k_uid")) & (F.col("dn") == F.col("k_dn")), "left_semi")

    r = of_day_members(src.table("dwd_member_regtype")).select(
        F.col("uid").alias("r_uid"), F.col("dn").alias("r_dn"), "appkey", "appregurl", "bdp_uuid",
        F.col("createtime").alias("reg_createtime"), "isranreg", "regsource", "regsourcename", "websiteid",
    )
    a = src.table("dwd_base_ad").select(F.col("adid").alias("a_adid"), F.col("dn").alias("a_dn"), "adname")
    w = src.table("dwd_base_website").select(
        F.col("siteid").alias("w_siteid"), F.col("dn").alias("w_dn"), "sitename", "siteurl",
        F.col("delete").alias("site_delete"), F.col("createtime").alias("site_createtime"),
        F.col("creator").alias("site_creator"),
    )
    # Payments are summed per member, site and VIP id before joining: every
    # joined row only needs the amount and the VIP id, so the sum over joined
    # rows (repeats multiplied by registrations) is unchanged while the join
    # sees one row per member and VIP id instead of one per payment.
    p = (
        of_day_members(src.table("dwd_pcentermempaymoney"))
        .groupBy(F.col("uid").alias("p_uid"), F.col("dn").alias("p_dn"), F.col("vip_id").alias("p_vip_id"))
        .agg(F.sum("paymoney").alias("p_paymoney"))
    )
    v = src.table("dwd_vip_level").select(
        F.col("vip_id").alias("v_vip_id"), F.col("dn").alias("v_dn"), "vip_level",
        F.col("start_time").alias("vip_start_time"), F.col("end_time").alias("vip_end_time"),
        F.col("last_modify_time").alias("vip_last_modify_time"), F.col("max_free").alias("vip_max_free"),
        F.col("min_free").alias("vip_min_free"), F.col("next_level").alias("vip_next_level"),
        F.col("operator").alias("vip_operator"),
    )
    return (
        m.join(r, (F.col("uid") == F.col("r_uid")) & (F.col("dn") == F.col("r_dn")), "left")
        .join(a, (F.col("ad_id") == F.col("a_adid")) & (F.col("dn") == F.col("a_dn")), "left")
        .join(w, (F.col("websiteid") == F.col("w_siteid")) & (F.col("dn") == F.col("w_dn")), "left")
        .join(p, (F.col("uid") == F.col("p_uid")) & (F.col("dn") == F.col("p_dn")), "left")
        .join(v, (F.col("p_vip_id") == F.col("v_vip_id")) & (F.col("dn") == F.col("v_dn")), "left")
    )


def _wide(src: DetailSource, day: str, zero_filled: bool) -> DataFrame:
    j = _joined_members(src, day)
    if zero_filled:
        j = j.withColumn("siteid", F.col("websiteid")).withColumn("vip_id", F.col("p_vip_id"))
    else:
        j = j.withColumn("siteid", F.col("w_siteid")).withColumn("vip_id", F.col("v_vip_id"))
    maxed = ["vip_level", "vip_end_time", "vip_last_modify_time"] + ([] if zero_filled else ["vip_next_level"])
    special = {"uid", "paymoney", "vip_start_time", "dt", "dn", "reg_createtime", "vip_id", *maxed}
    others = [c for c in WIDE_COLUMNS if c not in special]
    # One row per member: the least joined row by (reg_createtime, vip_id, the
    # rest in order), NULLs first, supplies the single-valued columns.
    chosen = F.min(F.struct("reg_createtime", "vip_id", *others)).alias("row")
    paid = F.sum("p_paymoney")
    if zero_filled:
        paid = F.coalesce(paid, F.lit(0).cast("decimal(20,4)"))
    agg = j.groupBy("uid", "dn").agg(
        chosen,
        paid.cast("decimal(20,4)").alias("paymoney"),
        F.min("vip_start_time").alias("vip_start_time"),
        *[F.max(c).alias(c) for c in maxed],
    )
    out = []
    for c in WIDE_COLUMNS:
        if c == "dt":
            out.append(F.lit(day).alias("dt"))
        elif c in ("uid", "dn", "paymoney", "vip_start_time", *maxed):
            out.append(F.col(c))
        else:
            out.append(F.col(f"row.{c}").alias(c))
    return agg.select(*out)


def member_wide(src: DetailSource, day: str) -> DataFrame:
    """One wide row per member of ``day``: profile, registration, ad, website, payments, VIP."""
    return _wide(src, day, zero_filled=False)


def member_wide_zero_filled(src: DetailSource, day: str) -> DataFrame:
    """As :func:`member_wide`, reporting members without payments as zero spend."""
    return _wide(src, day, zero_filled=True)


def payment_increments(src: DetailSource, day: str | None) -> DataFrame:
    """Per member, site (and day): amount paid (NULL counts 0) and highest VIP level as text."""
    p = src.table("dwd_pcentermempaymoney")
    if day is not None:
        p = p.where(F.col("dt") == day)
    v = src.table("dwd_vip_level").select(F.col("vip_id").alias("v_vip_id"), F.col("dn").alias("v_dn"), "vip_level")
    j = p.join(v, (F.col("vip_id") == F.col("v_vip_id")) & (F.col("dn") == F.col("v_dn")), "inner")
    return j.groupBy("uid", "dn", "dt").agg(
        F.sum(F.coalesce(F.col("paymoney"), F.lit(0).cast("decimal(10,4)"))).cast("decimal(20,4)").alias("paymoney"),
        F.max("vip_level").alias("vip_level"),
    )


def member_daily_payment(src: DetailSource, day: str) -> DataFrame:
    """The day's paid total and highest VIP level per member and site, as a history increment."""
    inc = payment_increments(src, day)
    return inc.select(
        "uid",
        "paymoney",
        "vip_level",
        F.lit(day_to_date_text(day)).alias("start_time"),
        F.lit(OPEN_END).alias("end_time"),
        "dn",
    )


def member_history(src: DetailSource, history: DataFrame, day: str) -> DataFrame:
    """Merge ``day``'s payments into ``history`` (see :func:`campuslake.operators.history.merge_history`)."""
    return H.merge_history(history, member_daily_payment(src, day))


def member_history_backfill(src: DetailSource) -> DataFrame:
    """The whole spending/VIP history rebuilt from every payment day, with no stored state."""
    inc = payment_increments(src, None).where(F.col("dt").isNotNull())
    inc = inc.withColumn("start_time", F.date_format(day_key(F.col("dt")), "yyyy-MM-dd"))
    return H.history_from_increments(inc.where(F.col("start_time").isNotNull()))


def member_history_asof(history: DataFrame, date: str) -> DataFrame:
    """Each member's running spend and VIP level valid on ``date`` (``yyyy-MM-dd``)."""
    return H.history_as_of(history, date).select("uid", "dn", "paymoney", "vip_level", "start_time")


def vip_level_changes(history: DataFrame) -> DataFrame:
    """Changes of VIP level between consecutive history versions, per site and level pair."""
    changes = H.level_changes(history)
    return changes.groupBy("dn", "from_level", "to_level").agg(
        F.count(F.lit(1)).alias("changes"), F.countDistinct("uid").alias("members")
    )


# Report column of each member count report.
COUNT_REPORTS = {
    "ads_register_appregurlnum": "appregurl",
    "ads_register_sitenamenum": "sitename",
    "ads_register_regsourcenamenum": "regsourcename",
    "ads_register_adnamenum": "adname",
    "ads_register_memberlevelnum": "memberlevel",
    "ads_register_viplevelnum": "vip_level",
}


def members_by(wide: DataFrame, column: str, day: str) -> DataFrame:
    """Members of the day's wide table per value of ``column`` and site (NULL is a value)."""
    return wide.groupBy(column, "dn").agg(F.count(F.lit(1)).alias("num")).select(
        column, "num", F.lit(day).alias("dt"), "dn"
    )


def top3_paying_members(wide: DataFrame, day: str) -> DataFrame:
    """The three biggest payers per site and member level (NULL totals last, then uid)."""
    ranked = top_rows(
        wide,
        ["dn", "memberlevel"],
        [F.col("paymoney").desc_nulls_last(), F.col("uid").asc_nulls_last()],
        3,
        "rownum",
    )
    return ranked.select(
        "uid", "memberlevel", "register", "appregurl", "regsourcename", "adname", "sitename", "vip_level",
        "paymoney", "rownum", F.lit(day).alias("dt"), "dn",
    )


def site_daily_kpis(src: DetailSource) -> DataFrame:
    """Per day and site: new member rows, registration rows, distinct payers and amount paid."""
    zero = F.lit(0).cast("long")
    m = src.table("dwd_member").select("dt", "dn", F.lit(1).cast("long").alias("m"), zero.alias("r"),
                                       F.lit(None).cast("long").alias("payer"),
                                       F.lit(None).cast("decimal(10,4)").alias("amount"))
    r = src.table("dwd_member_regtype").select("dt", "dn", zero.alias("m"), F.lit(1).cast("long").alias("r"),
                                               F.lit(None).cast("long").alias("payer"),
                                               F.lit(None).cast("decimal(10,4)").alias("amount"))
    p = src.table("dwd_pcentermempaymoney").select("dt", "dn", zero.alias("m"), zero.alias("r"),
                                                   F.col("uid").alias("payer"), F.col("paymoney").alias("amount"))
    return m.unionByName(r).unionByName(p).groupBy("dt", "dn").agg(
        F.sum("m").alias("new_members"),
        F.sum("r").alias("registrations"),
        F.countDistinct("payer").alias("payers"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,4)").alias("paid"),
    )


def member_payment_cohorts(src: DetailSource) -> DataFrame:
    """Members grouped by join day and site: how many pay on each following day."""
    joins = (
        src.table("dwd_member")
        .where(F.col("uid").isNotNull())
        .groupBy("uid", "dn")
        .agg(F.min("dt").alias("join_dt"))
    )
    pays = src.table("dwd_pcentermempaymoney").select(
        F.col("uid").alias("p_uid"), F.col("dn").alias("p_dn"), F.col("dt").alias("pay_dt")
    )
    days_after = F.datediff(day_key(F.col("pay_dt")), day_key(F.col("join_dt")))
    paid = (
        joins.join(pays, (F.col("uid") == F.col("p_uid")) & (F.col("dn") == F.col("p_dn")), "inner")
        .withColumn("days_after", days_after.cast("int"))
        .where(F.col("days_after") >= 0)
        .groupBy("dn", "join_dt", "days_after")
        .agg(F.countDistinct("uid").alias("members"))
    )
    cohorts = joins.groupBy(F.col("dn").alias("c_dn"), F.col("join_dt").alias("c_join_dt")).agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    return paid.join(
        cohorts, (F.col("dn") == F.col("c_dn")) & (F.col("join_dt") == F.col("c_join_dt")), "inner"
    ).select("dn", "join_dt", "days_after", "members", "cohort_size")


def approx_distinct_payers(src: DetailSource, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct paying members per day and site (HyperLogLog++)."""
    p = src.table("dwd_pcentermempaymoney")
    return p.groupBy("dt", "dn").agg(
        F.approx_count_distinct("uid", relative_error).cast("double").alias("payers")
    )


def member_retention(src: DetailSource) -> DataFrame:
    """Members grouped by their first payment day: how many pay again within 7 and 30 days."""
    from campuslake.functions.columns import ratio_half_up

    pays = src.table("dwd_pcentermempaymoney").where(F.col("uid").isNotNull()).select(
        "uid", "dn", day_key(F.col("dt")).alias("day")
    ).where(F.col("day").isNotNull())
    first = pays.groupBy("uid", "dn").agg(F.min("day").alias("first_day"))
    later = pays.select(F.col("uid").alias("l_uid"), F.col("dn").alias("l_dn"), F.col("day").alias("l_day"))
    gap = F.datediff(F.col("l_day"), F.col("first_day"))
    flags = (
        first.join(later, (F.col("uid") == F.col("l_uid")) & (F.col("dn") == F.col("l_dn")), "left")
        .groupBy("uid", "dn", "first_day")
        .agg(
            F.max(F.when((gap >= 1) & (gap <= 7), 1).otherwise(0)).alias("in_7"),
            F.max(F.when((gap >= 1) & (gap <= 30), 1).otherwise(0)).alias("in_30"),
        )
    )
    cohorts = flags.groupBy("dn", F.date_format("first_day", "yyyyMMdd").alias("first_pay_dt")).agg(
        F.count(F.lit(1)).alias("members"), F.sum("in_7").alias("repaid_7d"), F.sum("in_30").alias("repaid_30d")
    )
    return cohorts.select(
        "dn", "first_pay_dt", "members", "repaid_7d", "repaid_30d",
        ratio_half_up(F.col("repaid_7d"), F.col("members"), 4, 5).alias("rate_7d"),
        ratio_half_up(F.col("repaid_30d"), F.col("members"), 4, 5).alias("rate_30d"),
    )
