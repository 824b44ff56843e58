"""Quality rules kept as a ledger: measured once, decided by policy.

Every document is measured once and every rule evaluated once; the ledger
stores the measurements and one failure bit per rule.  A policy is a set of
rules: applying another version of it, or asking what each rule removes on
its own, only combines bits and reads no text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SPACE = r"[\x20\x09-\x0D]+"
_SYMBOLS = r"[^#*$%&|<>]+"
REPEAT_WINDOW = 8

# Rule name -> failing condition over the measurements.  The position in this
# table is the rule's bit, so rules are only ever added at the end.
RULES = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "n_dup_lines > 1 and 10 * n_dup_lines > 3 * n_lines",
    "symbols": "10 * n_symbols > n_words",
    "long_words": "word_chars > 15 * n_words",
    "upper_case": "2 * n_upper > word_chars",
}
BASE_RULES = ("few_words", "repeated_windows")

# Policy version -> rules that reject a document.
POLICIES = {
    "base": BASE_RULES,
    "v1": ("few_words", "repeated_windows", "symbols"),
    "v2": tuple(RULES),
}
CURRENT_POLICY = "v2"


def policy_mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column, width: int = REPEAT_WINDOW) -> Column:
    """Words that lie in a window of ``width`` words found twice or more in the text."""

    def window(words: Column, at: Column) -> Column:
        return F.xxhash64(*[F.get(words, at + k) for k in range(width)])

    def covered(windows: Column) -> Column:
        # Sorting by hash puts equal windows side by side; their positions,
        # in order, each cover up to `width` words not covered before.
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda o, i, k: F.coalesce(F.get(o, i + k)["h"] == F.get(o, i)["h"], F.lit(False))
        found = _let(
            ordered,
            lambda o: F.array_sort(
                F.transform(F.filter(F.sequence(F.lit(0), F.size(o) - 1), lambda i: (same(o, i, 1)) | ((i > 0) & same(o, F.greatest(i, F.lit(1)), -1))), lambda i: F.get(o, i)["i"])
            ),
        )
        return _let(
            found,
            lambda at: F.aggregate(
                F.transform(at, lambda p, i: F.least(F.lit(width), F.coalesce(F.get(at, i + 1) - p, F.lit(width)))), F.lit(0), lambda total, n: total + n
            ),
        )

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - width), lambda at: window(words, at))
    return F.when(F.size(words) <= width, 0).otherwise(
        _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))
    )


def rule_ledger(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Measurements of every row of ``docs`` and ``failed``, one bit per failed rule of :data:`RULES`.

    Words are runs of characters other than ASCII white space.  A null text
    measures like an empty one: it has no words and fails ``few_words``.
    Repeated rows are measured one by one.  Columns named in ``keep`` come
    along; others are not read.  An empty table gives an empty ledger.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = (
        docs.select(*keep, text.alias("_text"))
        .withColumn("_words", F.array_remove(F.split("_text", _SPACE), ""))
        .select(
            *keep,
            F.size("_words").cast("long").alias("n_words"),
            F.length(F.regexp_replace("_text", _SPACE, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace("_text", _SYMBOLS, "")).cast("long").alias("n_symbols"),
            F.length(F.regexp_replace("_text", r"[^\p{Lu}]+", "")).cast("long").alias("n_upper"),
            _let(lines, lambda found: F.struct(F.size(found).cast("long").alias("n"), F.size(F.array_distinct(found)).cast("long").alias("d"))).alias("_lines"),
            _let(F.col("_words"), lambda words: _repeated_words(words)).cast("long").alias("n_repeat_words"),
        )
    )
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(0) for bit, rule in enumerate(RULES.values())]
    return measured.select(
        *keep, "n_words", "word_chars", "n_symbols", "n_upper", F.col("_lines.n").alias("n_lines"),
        (F.col("_lines.n") - F.col("_lines.d")).alias("n_dup_lines"), "n_repeat_words",
    ).withColumn("failed", reduce(Column.bitwiseOR, bits).cast("int"))


def passes(rules: tuple[str, ...]) -> Column:
    """Whether a row of the ledger breaks none of the named rules."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(rules))) == 0


def policy_effects(ledger: DataFrame, policies: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """What each policy removes and what each of its rules removes alone.

    Returns ``policy, rule, n_failed, n_only`` from the distinct failure
    patterns of the ledger: documents failing the rule, and documents that
    the policy would keep without it.  ``rule`` null is the whole policy.
    """
    patterns = ledger.groupBy("failed").agg(F.count("*").alias("n"))
    asked = [
        (policy, rule, policy_mask(rules), policy_mask((rule,) if rule else rules))
        for policy, rules in (policies or POLICIES).items()
        for rule in (None, *rules)
    ]
    questions = F.explode(F.array(*[F.struct(F.lit(p).alias("policy"), F.lit(r).cast("string").alias("rule"), F.lit(m).alias("mask"), F.lit(b).alias("bit")) for p, r, m, b in asked]))
    hit = F.expr("failed & bit") != 0
    return (
        patterns.select("failed", "n", questions.alias("q"))
        .select("failed", "n", "q.*")
        .groupBy("policy", "rule")
        .agg(F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("n_failed"), F.sum(F.when(hit & (F.expr("failed & mask & ~bit") == 0), F.col("n")).otherwise(0)).alias("n_only"))
    )


def drop_low_quality(docs: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """``docs`` without the rows that break a rule of the policy; all columns stay."""
    names = [f"_c{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*names).withColumn("text", F.col(names[docs.columns.index("text")]))
    return rule_ledger(plain, keep=tuple(names)).where(passes(POLICIES[policy])).select(*names).toDF(*docs.columns)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measurements, failed rules and verdict under the current policy."""
    ledger = rule_ledger(spark.read.parquet(f"{root}/documents.parquet"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE_RULES)).alias("base_failed"), passes(POLICIES[CURRENT_POLICY]).alias("kept"), "failed", "n_upper", "n_lines",
    )
