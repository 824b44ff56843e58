"""Reading landed line tables and recognising JSON object lines.

A line is usable when it is exactly one JSON object.  Spark's JSON reader
stops at the end of the first value and ignores what follows, so each line is
parsed as the first of two elements of an array: a second object, trailing
text or a surplus brace then makes a third element or a corrupt record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuslake.sources.specs import RAW_SCHEMAS

CORRUPT = "_corrupt_record"
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def table_path(root: str, table: str) -> str:
    """Location of a landed table below an input root."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read a landed table with its declared schema (never inferred)."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(table_path(root, table))


def _wrapped_schema(line: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("v", T.ArrayType(line)), T.StructField(CORRUPT, T.StringType())])


def parse_lines(lines: DataFrame, keys: list[str] | None, line_col: str = "line", alias: str = "j") -> DataFrame:
    """Attach the parsed object as column ``alias``; NULL for other lines.

    It is a struct with each of ``keys`` as text, or, when ``keys`` is None, a
    map from every key of the line to its text.

    The parse sits in a generator (``explode`` of a one-element array) so
    that later filters on its fields reuse the single parse instead of
    copying ``from_json`` into each predicate.
    """
    text = T.StringType()
    fields = T.MapType(text, text) if keys is None else T.StructType([T.StructField(k, text) for k in keys])
    wrapped = F.concat(F.lit('{"v":['), F.col(line_col), F.lit(",{}]}"))
    parsed = lines.select("*", F.explode(F.array(F.from_json(wrapped, _wrapped_schema(fields), JSON_OPTIONS))).alias("_parsed"))
    one = F.col(f"_parsed.{CORRUPT}").isNull() & (F.size("_parsed.v") == 2)
    return parsed.withColumn(alias, F.when(one, F.get("_parsed.v", F.lit(0)))).drop("_parsed")


def with_object_flag(lines: DataFrame, line_col: str = "line", flag: str = "is_object") -> DataFrame:
    """Add a boolean column telling whether each line is a JSON object."""
    parsed = parse_lines(lines, ["dt"], line_col, alias="_obj")
    return parsed.withColumn(flag, F.col("_obj").isNotNull()).drop("_obj")
