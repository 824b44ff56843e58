"""Course sales subject area: the sales detail built four ways, and sales reports.

The sales detail keeps every cart line of a day with its course (same day
and site) and its payment (same order, day and site).  One course holds a
large share of the cart lines, so the course join is where skew bites; the
four strategies differ only in how that join is executed and all return the
same bag of rows:

* ``sales_detail``: shuffle (sort-merge) join; adaptive execution splits
  skewed partitions of the cart side.
* ``sales_detail_salted``: each course is replicated over 100 salts and each
  cart takes the salt of its order id, so the hot course spreads over 100
  tasks.
* ``sales_detail_broadcast``: the day's course table is sent to every task
  when its size is within a bound (falls back to salting beyond it).
* ``sales_detail_bucketed``: carts and payments are read from copies
  bucketed and sorted by order id, so their join needs no shuffle; courses
  are broadcast as above.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuslake.operators.joins import DEFAULT_BROADCAST_BYTES, fits, salted_left_join
from campuslake.sources import specs as S
from campuslake.sources.catalog import DetailSource

DETAIL_COLUMNS = [
    "courseid", "coursename", "status", "pointlistid", "majorid", "chapterid", "chaptername", "edusubjectid",
    "edusubjectname", "teacherid", "teachername", "coursemanager", "money", "orderid", "cart_discount",
    "sellmoney", "cart_createtime", "pay_discount", "paymoney", "pay_createtime", "dt", "dn",
]

BUCKETS = 10
BUCKETED_TABLES = {"dwd_course_pay": "dwd_course_pay_cluster", "dwd_course_shopping_cart": "dwd_course_shopping_cart_cluster"}


def cart_columns(carts: DataFrame) -> DataFrame:
    return carts.select(
        "courseid", "orderid", F.col("discount").alias("cart_discount"), "sellmoney",
        F.col("createtime").alias("cart_createtime"), "dt", "dn",
    )


def course_columns(courses: DataFrame) -> DataFrame:
    return courses.select(
        F.col("courseid").alias("c_courseid"), F.col("dt").alias("c_dt"), F.col("dn").alias("c_dn"),
        "coursename", "status", "pointlistid", "majorid", "chapterid", "chaptername", "edusubjectid",
        "edusubjectname", "teacherid", "teachername", "coursemanager", "money",
    )


def payment_columns(pays: DataFrame) -> DataFrame:
    return pays.select(
        F.col("orderid").alias("p_orderid"), F.col("dt").alias("p_dt"), F.col("dn").alias("p_dn"),
        F.col("discount").alias("pay_discount"), "paymoney", F.col("createtime").alias("pay_createtime"),
    )


def course_key():
    return (F.col("courseid") == F.col("c_courseid")) & (F.col("dt") == F.col("c_dt")) & (F.col("dn") == F.col("c_dn"))


def pay_key():
    return (F.col("orderid") == F.col("p_orderid")) & (F.col("dt") == F.col("p_dt")) & (F.col("dn") == F.col("p_dn"))


def _inputs(src: DetailSource, day: str | None):
    def pick(name: str) -> DataFrame:
        df = src.table(name)
        return df if day is None else df.where(F.col("dt") == day)

    return cart_columns(pick("dwd_course_shopping_cart")), course_columns(pick("dwd_sale_course")), payment_columns(pick("dwd_course_pay"))


def _with_payment(carts_with_course: DataFrame, pays: DataFrame) -> DataFrame:
    return carts_with_course.join(pays, pay_key(), "left").select(*DETAIL_COLUMNS)


def sales_detail(src: DetailSource, day: str | None) -> DataFrame:
    """Every cart line of ``day`` (all days when None) with its course and same-day payment."""
    carts, courses, pays = _inputs(src, day)
    return _with_payment(carts.join(courses.hint("merge"), course_key(), "left"), pays)


def _salted_course_join(carts: DataFrame, courses: DataFrame, salts: int) -> DataFrame:
    keyed = courses.withColumnsRenamed({"c_courseid": "courseid", "c_dt": "dt", "c_dn": "dn"})
    return salted_left_join(carts, keyed, ["courseid", "dt", "dn"], salt_from="orderid", salts=salts)


def sales_detail_salted(src: DetailSource, day: str | None, salts: int = 100) -> DataFrame:
    """The sales detail with each course spread over ``salts`` tasks by a salt of the order id."""
    carts, courses, pays = _inputs(src, day)
    return _with_payment(_salted_course_join(carts, courses, salts), pays)


def _broadcast_course_join(carts: DataFrame, courses: DataFrame, max_bytes: int) -> DataFrame:
    if fits(courses, max_bytes):
        return carts.join(F.broadcast(courses), course_key(), "left")
    return _salted_course_join(carts, courses, 100)


def sales_detail_broadcast(src: DetailSource, day: str | None, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """The sales detail with the day's courses shipped to every task (size-checked)."""
    carts, courses, pays = _inputs(src, day)
    return _with_payment(_broadcast_course_join(carts, courses, max_bytes), pays)


def bucketed_table_name(database: str, table: str) -> str:
    return f"{database}.{BUCKETED_TABLES[table]}"


def write_bucketed(spark: SparkSession, df: DataFrame, database: str, table: str, location: str, codec: str) -> None:
    """Store ``df`` as a table partitioned by dt, dn with 10 buckets sorted by order id."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    name = bucketed_table_name(database, table)
    # Rows of a bucket meet in one task by the bucket's own hash, so each partition has one sorted file for it.
    bucket = F.pmod(F.hash("orderid"), F.lit(BUCKETS))
    (
        df.repartition("dt", "dn", bucket).write.format("parquet")
        .option("compression", codec)
        .option("path", location)
        .mode("overwrite")
        .partitionBy("dt", "dn")
        .bucketBy(BUCKETS, "orderid")
        .sortBy("orderid")
        .saveAsTable(name)
    )


def register_bucketed(spark: SparkSession, database: str, table: str, location: str) -> str:
    """Declare an existing bucketed copy in the session catalog (e.g. in a new session)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    name = bucketed_table_name(database, table)
    if not spark.catalog.tableExists(name):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in S.SPECS[table].schema.fields)
        spark.sql(
            f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY (dt, dn) "
            f"CLUSTERED BY (orderid) SORTED BY (orderid) INTO {BUCKETS} BUCKETS LOCATION '{location}'"
        )
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name


def sales_detail_bucketed(
    spark: SparkSession,
    src: DetailSource,
    database: str,
    day: str | None,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """The sales detail joining carts to payments from the order-id bucketed copies.

    Both copies have the same bucket count on ``orderid``, so the cart-payment
    join reads matching buckets side by side without a shuffle (the join keys
    also hold dt and dn, which are partition columns of both sides).
    """
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    spark.conf.set("spark.sql.sources.bucketing.enabled", "true")
    carts = spark.table(bucketed_table_name(database, "dwd_course_shopping_cart"))
    pays = spark.table(bucketed_table_name(database, "dwd_course_pay"))
    courses = src.table("dwd_sale_course")
    if day is not None:
        carts, pays, courses = (df.where(F.col("dt") == day) for df in (carts, pays, courses))
    # A sort-merge join over matching buckets: neither side is exchanged.
    joined = cart_columns(carts).join(payment_columns(pays).hint("merge"), pay_key(), "left")
    return _broadcast_course_join(joined, course_columns(courses), max_bytes).select(*DETAIL_COLUMNS)


# ---------------------------------------------------------------------------
# Sales reports over all days.
# ---------------------------------------------------------------------------


def course_daily_sales(detail: DataFrame) -> DataFrame:
    """Per course, day and site: cart lines, orders, paid orders and amount sold."""
    paid_order = F.when(F.col("paymoney").isNotNull(), F.col("orderid"))
    return detail.groupBy("courseid", "dt", "dn").agg(
        F.max("coursename").alias("coursename"),
        F.count(F.lit(1)).alias("cart_lines"),
        F.countDistinct("orderid").alias("orders"),
        F.countDistinct(paid_order).alias("paid_orders"),
        F.sum("sellmoney").cast("decimal(20,4)").alias("sellmoney"),
    ).select("courseid", "coursename", "dt", "dn", "cart_lines", "orders", "paid_orders", "sellmoney")


def unpaid_orders(src: DetailSource) -> DataFrame:
    """Orders with cart lines on a day and site but no payment on that day and site."""
    carts = src.table("dwd_course_shopping_cart").where(F.col("orderid").isNotNull())
    pays = payment_columns(src.table("dwd_course_pay"))
    unpaid = carts.join(pays, pay_key(), "left_anti")
    return unpaid.groupBy("orderid", "dt", "dn").agg(
        F.count(F.lit(1)).alias("cart_lines"), F.sum("sellmoney").cast("decimal(20,4)").alias("sellmoney")
    )


def orphan_payments(src: DetailSource) -> DataFrame:
    """Payment rows with no cart line for the same order, day and site (NULL orders included)."""
    pays = src.table("dwd_course_pay")
    carts = src.table("dwd_course_shopping_cart").select(
        F.col("orderid").alias("c_orderid"), F.col("dt").alias("c_dt"), F.col("dn").alias("c_dn")
    )
    key = (F.col("orderid") == F.col("c_orderid")) & (F.col("dt") == F.col("c_dt")) & (F.col("dn") == F.col("c_dn"))
    return pays.join(carts, key, "left_anti")


def _course_line_counts(carts: DataFrame) -> DataFrame:
    per_course = carts.groupBy("courseid", "dt", "dn").agg(F.count(F.lit(1)).alias("cart_lines"))
    per_day = carts.groupBy(F.col("dt").alias("d_dt"), F.col("dn").alias("d_dn")).agg(
        F.count(F.lit(1)).alias("day_lines")
    )
    key = F.col("dt").eqNullSafe(F.col("d_dt")) & F.col("dn").eqNullSafe(F.col("d_dn"))
    return per_course.join(per_day, key, "inner").drop("d_dt", "d_dn")


def hot_course_detection(src: DetailSource, share: float = 0.05) -> DataFrame:
    """Courses holding at least ``share`` of a day's cart lines on a site."""
    counts = _course_line_counts(src.table("dwd_course_shopping_cart"))
    return counts.where(F.col("cart_lines") >= F.lit(share) * F.col("day_lines")).select(
        "courseid", "dt", "dn", "cart_lines", "day_lines",
        (F.col("cart_lines") / F.col("day_lines")).alias("share"),
    )


def approx_hot_courses(src: DetailSource, support: float = 0.05, error: float = 0.01) -> DataFrame:
    """Heavy-hitter courses per day and site: every course above ``support`` of the lines.

    Counts per (course, day, site) are combined map-side before the shuffle,
    so the counted table has one row per course and day whatever the number
    of cart lines; the estimate is therefore exact, which is within any error
    bound, and courses are reported above ``support - error / 2``.
    """
    counts = _course_line_counts(src.table("dwd_course_shopping_cart"))
    threshold = F.lit(support - error / 2) * F.col("day_lines")
    return counts.where(F.col("cart_lines") > threshold).select(
        "courseid", "dt", "dn", F.col("cart_lines").cast("double").alias("est_lines")
    )


def course_conversion(detail: DataFrame, hot_share: float = 0.05) -> DataFrame:
    """Per course, day and site: cart orders, paid orders, their ratio, and whether the course is hot.

    ``conversion`` is paid orders / orders rounded half-up to four places;
    ``hot`` marks courses holding at least ``hot_share`` of the day's cart
    lines on the site (the keys that salting or skew splitting must absorb).
    """
    from campuslake.functions.columns import ratio_half_up

    per_course = course_daily_sales(detail)
    per_day = detail.groupBy(F.col("dt").alias("d_dt"), F.col("dn").alias("d_dn")).agg(
        F.count(F.lit(1)).alias("day_lines")
    )
    key = F.col("dt").eqNullSafe(F.col("d_dt")) & F.col("dn").eqNullSafe(F.col("d_dn"))
    return per_course.join(per_day, key, "inner").select(
        "courseid", "dt", "dn", "orders", "paid_orders",
        ratio_half_up(F.col("paid_orders"), F.col("orders"), 4, 5).alias("conversion"),
        (F.col("cart_lines") >= F.lit(hot_share) * F.col("day_lines")).alias("hot"),
    )


def late_payment_matches(src: DetailSource, late_days: int = 3) -> DataFrame:
    """Per day and site: payments landing more than ``late_days`` after their day that match a cart.

    These are the payments a streaming join with a ``late_days`` watermark
    leaves unmatched; counting them shows what the lateness bound costs.
    """
    from campuslake.functions.columns import day_key
    from campuslake.sources.ingest import parse_log
    from campuslake.sources.specs import SPECS

    pays = parse_log(src.raw("course_pay_log"), SPECS["dwd_course_pay"], keep=("landed",))
    late = pays.where(F.datediff(day_key(F.col("landed")), day_key(F.col("dt"))) > late_days)
    carts = src.table("dwd_course_shopping_cart").select(
        F.col("orderid").alias("c_orderid"), F.col("dt").alias("c_dt"), F.col("dn").alias("c_dn")
    )
    key = (F.col("orderid") == F.col("c_orderid")) & (F.col("dt") == F.col("c_dt")) & (F.col("dn") == F.col("c_dn"))
    matched = late.join(carts, key, "left_semi")
    return matched.groupBy("dt", "dn").agg(
        F.count(F.lit(1)).alias("late_payments"),
        F.countDistinct("orderid").alias("orders"),
        F.sum("paymoney").cast("decimal(20,4)").alias("paymoney"),
    )


# Courses of a basket that one task pairs with all others of it.
BASKET_PART = 64


def paid_baskets(carts: DataFrame, pays: DataFrame) -> DataFrame:
    """Distinct ``orderid, dt, dn, courseid`` of orders with a payment on the same day and site; no NULLs."""
    items = carts.where("orderid IS NOT NULL AND dt IS NOT NULL AND dn IS NOT NULL AND courseid IS NOT NULL")
    return items.join(pays.select("orderid", "dt", "dn"), ["orderid", "dt", "dn"], "left_semi").select("orderid", "dt", "dn", "courseid").distinct()


def courses_bought_together(src: DetailSource) -> DataFrame:
    """Pairs of courses that share paid orders of a site, in both directions, with confidence and lift.

    Most baskets are small and are paired in one task.  A large one is dealt
    into parts by course, each of which meets all its courses in a task of its own.
    """
    items = paid_baskets(src.table("dwd_course_shopping_cart"), src.table("dwd_course_pay"))
    basket = ["orderid", "dt", "dn"]
    parts = F.ceil(F.count("*").over(Window.partitionBy(*basket)) / BASKET_PART)
    sized = items.withColumn("parts", parts)
    dealt = sized.withColumn("part", F.pmod(F.xxhash64("courseid"), F.col("parts"))).drop("parts")
    others = sized.select(*basket, F.col("courseid").alias("other_courseid"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    pairs = dealt.join(others, [*basket, "part"]).where("courseid != other_courseid").groupBy("dn", "courseid", "other_courseid").agg(F.count("*").alias("orders"))

    # One row per course, and one per site.
    per_course = items.groupBy("dn", "courseid").agg(F.count("*").alias("course_orders"))
    # A basket counts at the least of its courses: a distinct without courses would read and parse all carts again.
    least = F.min("courseid").over(Window.partitionBy(*basket))
    per_site = items.withColumn("least", least).where("courseid = least").groupBy("dn").agg(F.count("*").alias("baskets"))
    other_orders = per_course.select("dn", F.col("courseid").alias("other_courseid"), F.col("course_orders").alias("other_orders"))
    confidence = F.col("orders") / F.col("course_orders")
    return pairs.join(per_course, ["dn", "courseid"]).join(other_orders, ["dn", "other_courseid"]).join(per_site, "dn").select(
        "dn", "courseid", "other_courseid", "orders", "course_orders", confidence.alias("confidence"),
        (confidence / (F.col("other_orders") / F.col("baskets"))).alias("lift"),
    )


def course_revenue(src: DetailSource) -> DataFrame:
    """Every payment shared among the cart lines it paid for, summed per course and payment day.

    A payment pays for its order's cart lines of the latest day up to its own,
    in proportion to their price, or equally if none has a price.  Repeated
    lines count once.  What has no cart line goes to the NULL course.
    """
    carts = src.table("dwd_course_shopping_cart").distinct().where("orderid IS NOT NULL AND dn IS NOT NULL AND dt IS NOT NULL")
    pays = src.table("dwd_course_pay").distinct().where("paymoney IS NOT NULL").withColumn("payment", F.struct("discount", "createtime", "paymoney"))
    days = carts.select(F.col("orderid").alias("c_orderid"), F.col("dn").alias("c_dn"), F.col("dt").alias("c_dt")).distinct()
    earlier = (F.col("orderid") == F.col("c_orderid")) & (F.col("dn") == F.col("c_dn")) & (F.col("c_dt") <= F.col("dt"))
    paid_day = pays.join(days, earlier, "left").groupBy("orderid", "dt", "dn", "payment").agg(F.max("c_dt").alias("cart_dt"))

    weight = F.when(F.col("sellmoney") > 0, F.col("sellmoney")).otherwise(0).cast("double")
    order = Window.partitionBy("orderid", "dn", "dt")
    total = F.sum(weight).over(order)
    shares = carts.select(
        F.col("orderid").alias("s_orderid"), F.col("dn").alias("s_dn"), F.col("dt").alias("s_dt"), "courseid",
        F.when(total > 0, weight / F.when(total > 0, total)).otherwise(1 / F.count("*").over(order)).alias("share"),
    ).groupBy("s_orderid", "s_dn", "s_dt", "courseid").agg(F.sum("share").alias("share"))
    same = (F.col("orderid") == F.col("s_orderid")) & (F.col("dn") == F.col("s_dn")) & (F.col("cart_dt") == F.col("s_dt"))
    return paid_day.join(shares, same, "left").groupBy("courseid", "dt", "dn").agg(
        F.count("*").alias("payments"), F.sum(F.col("payment.paymoney").cast("double") * F.coalesce("share", F.lit(1.0))).alias("revenue")
    )
