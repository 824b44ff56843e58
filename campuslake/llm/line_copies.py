"""Lines that repeat an earlier line of the corpus, word for word or with one word changed.

Equal lines are collapsed by digest, whatever their length.  For the longer
ones the search goes on with a join of deletion neighbourhoods: a line emits one hashed key for each way of leaving
out a word, and lines that are one word apart share a key.

* Leaving out word i and keeping its place: equal keys mean lines that
  differ in that word at most.
* Leaving out word i and closing the gap: the key equals that of a whole
  line with one word fewer.

The earliest line of a key is therefore enough, however many lines share it,
and no pairs within a key are made.  Only lines that share the first or last
half of their words with a line of nearly equal length can be one word apart;
the others emit no keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.llm.storage import RunTables

MIN_WORDS = 5


def _lines(docs: DataFrame) -> DataFrame:
    """``at`` (doc_id, line_no) and ``line`` of every line."""
    numbered = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return numbered.select(F.struct("doc_id", "line_no").alias("at"), "line")


def _words() -> Column:
    return F.array_remove(F.split(F.lower("line"), r"[\x20\x09-\x0D]+"), "")


def _halves() -> Column:
    """Keys of the first and last half of a line, taken for its own length and for one word fewer."""
    keys = []
    for length in (F.size("words"), F.size("words") - 1):
        half = F.floor(length / 2).cast("int")
        keys.append(F.xxhash64(F.lit("first"), length, F.slice("words", F.lit(1), half)))
        keys.append(F.xxhash64(F.lit("last"), length, F.slice("words", F.size("words") - half + 1, half)))
    return F.array(*keys)


def _neighbourhood() -> Column:
    """``(key, role)`` of a line: with a word replaced, with a word left out, and whole."""
    n = F.size("words")
    word = lambda i: F.coalesce(F.get("words", i), F.lit(""))
    before = lambda i: F.when(i > 0, word(F.greatest(i - 1, F.lit(0)))).otherwise(F.lit(""))
    pair = lambda a, b: F.xxhash64(a, b).bitwiseAND(F.lit((1 << 40) - 1))
    placed = lambda i: F.xxhash64(word(i), i).bitwiseAND(F.lit((1 << 40) - 1))
    places = F.sequence(F.lit(0), n - 1)
    total = lambda terms: F.aggregate(terms, F.lit(0).cast("long"), lambda a, b: a + b)
    sums = F.array(
        F.struct(
            total(F.transform(places, placed)).alias("placed"),
            total(F.transform(F.sequence(F.lit(0), n), lambda i: pair(before(i), word(i)))).alias("pairs"),
        )
    )
    variants = lambda s: F.concat(
        F.transform(places, lambda i: F.struct(F.xxhash64(F.lit("replaced"), n, i, s["placed"] - placed(i)).alias("key"), F.lit("replaced").alias("role"))),
        F.transform(
            places,
            lambda i: F.struct(
                F.xxhash64(F.lit("whole"), n - 1, s["pairs"] - pair(before(i), word(i)) - pair(word(i), word(i + 1)) + pair(before(i), word(i + 1))).alias("key"),
                F.lit("longer").alias("role"),
            ),
        ),
        F.array(F.struct(F.xxhash64(F.lit("whole"), n, s["pairs"]).alias("key"), F.lit("whole").alias("role"))),
    )
    return F.element_at(F.transform(sums, variants), 1)


def _one_word_apart(a: str, b: str) -> Column:
    """Whether one word replaced, added or left out turns ``a`` into ``b``.

    That is so when their equal first words and equal last words make up all
    but one word of the longer line.
    """

    def equal_words(a: Column, b: Column) -> Column:
        same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
        return F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, F.size(same))

    longer = F.greatest(F.size(a), F.size(b))
    return equal_words(F.col(a), F.col(b)) + equal_words(F.reverse(a), F.reverse(b)) >= longer - 1


def copied_lines(docs: DataFrame, min_words: int = MIN_WORDS, tables: RunTables | None = None) -> DataFrame:
    """Lines of ``docs`` that repeat an earlier line, at most one word apart.

    Returns ``doc_id, line_no, first_doc_id, first_line_no, edits``.  Lines
    are split at ``\\n`` and numbered from 0; the earlier of two lines is the
    one with the smaller ``(doc_id, line_no)``.  Case and white space do not
    count.  A line goes if any earlier line is within the bound, even one
    that goes itself.  Lines of fewer than ``min_words`` words are compared
    word for word only: one word is too much of them.  Lines without a word
    and null texts have nothing to compare; rows without an id are left alone;
    rows that repeat an id are one document.
    Other columns are not read.  An empty table gives an empty result.
    """
    tables = tables or RunTables(docs.sparkSession)
    digest = F.unhex(F.md5(F.array_join("words", " ")))
    halves = F.when(F.size("words") >= min_words, _halves())
    worded = _lines(docs).select("at", _words().alias("words")).where(F.size("words") > 0)
    lines = tables.keep(worded.select("at", digest.alias("digest"), halves.alias("halves")), "lines")
    firsts = tables.keep(lines.groupBy("digest").agg(F.min(F.struct("at", "halves")).alias("f")).select("digest", "f.at", "f.halves"), "firsts")

    halves = firsts.select(F.xxhash64("digest").alias("line"), F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a != b").select("half")
    suspects = halves.join(shared, "half", "left_semi").select("line").distinct()
    suspects = firsts.withColumn("line", F.xxhash64("digest")).join(suspects, "line", "left_semi").select("at")
    near = tables.keep(_lines(docs).join(suspects.hint("shuffle_hash"), "at").distinct().select("at", _words().alias("words")), "near")

    keys = near.select("at", F.explode(_neighbourhood()).alias("k")).select("at", "k.key", "k.role")
    earliest = keys.groupBy("key").agg(
        *[F.min(F.when(F.col("role") == role, F.col("at"))).alias(role) for role in ("replaced", "whole", "longer")], F.count("*").alias("n")
    ).where("n > 1").drop("n")
    partner = F.expr("case role when 'replaced' then replaced when 'whole' then longer else whole end")
    pairs = keys.join(earliest, "key").select("at", partner.alias("first")).where("first < at").distinct()
    words = near.select(F.col("at").alias("first"), F.col("words").alias("first_words"))
    edited = (
        pairs.join(near, "at").join(words, "first").where(_one_word_apart("words", "first_words")).groupBy("at").agg(F.min("first").alias("near_first"))
    )
    found = firsts.select("digest", F.col("at").alias("same_first")).join(edited.withColumnRenamed("at", "same_first"), "same_first", "left")
    return (
        lines.select("at", "digest")
        .join(found, "digest")
        .where("at != same_first or near_first is not null")
        .select("at.*", F.coalesce("near_first", "same_first").alias("first"), F.when(F.col("near_first").isNull(), 0).otherwise(1).alias("edits"))
        .select("doc_id", "line_no", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line_no").alias("first_line_no"), "edits")
    )


def drop_copied_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with copied lines cut from their texts.

    A document left without a word goes; one that had none before stays.
    ``n_chars``, where there is one, follows the new text.
    """
    gone = copied_lines(docs, min_words).groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line_no").alias("_gone"))
    lines = F.split("text", "\n")
    left = F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_gone"), lambda i: i)
    cut = (
        docs.join(gone, F.col("doc_id") == F.col("_id"), "left")
        .withColumn("_lines", F.when(F.col("_gone").isNotNull(), lines))
        .withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda i: F.get("_lines", i)), "\n")))
        .where(F.col("_gone").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    )
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("_gone").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return cut.select(*docs.columns)


def corpus_line_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the documents that repeats an earlier one, with the line it repeats."""
    return copied_lines(spark.read.parquet(f"{root}/documents.parquet"))
