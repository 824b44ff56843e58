"""Column rules on small rows built here, including odd values."""

from decimal import Decimal

from pyspark.sql import functions as F

from campuslake.functions import columns as C


def _one(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_masks(spark):
    # Names and phone numbers below are made up for the test.
    assert _one(spark, ["王小明", "", None, "Ann"], C.mask_name) == ["王xx", None, None, "Axx"]
    assert _one(spark, ["13812345678", "138", None, "138123456789"], C.mask_phone) == [
        "138*****5678",
        None,
        None,
        "138*****5678",
    ]
    assert _one(spark, ["secret", None], C.mask_password) == ["******", "******"]


def test_reg_source_names(spark):
    assert _one(spark, ["1", "2", "3", "4", "5", "x", "", None], C.reg_source_name) == [
        "PC", "Mobile", "App", "WeChat", "other", "other", "other", "other",
    ]


def test_scores_round_half_up(spark):
    got = _one(spark, ["0.25", "-0.25", "60.04", "60.05", "abc", "", "999.96", "12.5"], C.as_score)
    assert got == [Decimal("0.3"), Decimal("-0.3"), Decimal("60.0"), Decimal("60.1"), None, None, None, Decimal("12.5")]
    assert _one(spark, ["", None, "x"], lambda c: C.as_score(c, missing_zero=True)) == [Decimal("0.0"), Decimal("0.0"), None]


def test_bigint_rules(spark):
    got = _one(spark, ["12", "-3", "", None, "3.5", "n/a", "?", "12,50", "99999999999"], C.as_bigint)
    assert got == [12, -3, 0, 0, None, None, None, None, 99999999999]
    assert _one(spark, ["", None, "7"], lambda c: C.as_bigint(c, None)) == [None, None, 7]


def test_timestamps(spark):
    got = _one(spark, ["2026-06-01 10:00:00", "2026/06/01", "", "2026-06-01", "2026-13-01 00:00:00"], C.as_timestamp)
    assert got[0] is not None and all(v is None for v in got[1:])


def test_score_bands(spark):
    values = [Decimal(v) if v is not None else None for v in ["0", "20", "20.1", "60", "100", "100.1", "-1", None]]
    got = _one(spark, values, C.score_band, "decimal(4,1)")
    assert got == ["0-20", "0-20", "20-40", "40-60", "80-100", None, None, None]


def test_ratio_half_up_exact(spark):
    pairs = [(29, 200), (1, 3), (2, 3), (1, 8), (0, 5), (5, 0)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(C.ratio_half_up(F.col("a"), F.col("b"))).collect()]
    assert got == [Decimal("0.15"), Decimal("0.33"), Decimal("0.67"), Decimal("0.13"), Decimal("0.00"), None]


def test_mean_half_up(spark):
    df = spark.createDataFrame([(Decimal("20.1"), 2), (Decimal("2001"), 2)], "s decimal(14,1), n long")
    got = [r[0] for r in df.select(C.mean_half_up(F.col("s"), F.col("n"), 1, "decimal(10,1)")).collect()]
    assert got == [Decimal("10.1"), Decimal("1000.5")]
