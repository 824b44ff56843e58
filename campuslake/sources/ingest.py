"""Spec-driven ingest: landed log lines to typed detail rows.

``parse_log`` is the one operator behind all detail loads: filter the line
table to one log (pushed down to the Parquet scan), parse each line once,
keep JSON objects only, and project every stored column by its rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.functions import columns as C
from campuslake.sources import specs as S
from campuslake.sources.raw import parse_lines, read_raw


# Rules whose value is kept as text; only these need the original spelling of
# unquoted fractional numbers (numeric rules read the same value either way).
_TEXT_RULES = {S.STRING, S.MASK_NAME, S.MASK_PHONE}


def _text(obj: Column, line: Column, keys: tuple[str, ...], exact: bool) -> Column:
    values = [C.exact_text(obj[k], line, k) if exact else obj[k] for k in keys]
    return values[0] if len(values) == 1 else F.coalesce(*values)


def column_expr(col: S.Col, obj: Column, line: Column) -> Column:
    """Typed value of one stored column from the parsed object."""
    rule = col.rule
    if rule == S.REG_SOURCE_NAME:
        return C.reg_source_name(obj["regsource"])
    text = _text(obj, line, col.json_keys, rule in _TEXT_RULES)
    if rule == S.STRING:
        return text
    if rule == S.LONG:
        return C.as_bigint(text, 0)
    if rule == S.LONG_OR_NULL:
        return C.as_bigint(text, None)
    if rule == S.MONEY:
        return C.as_decimal(text, 10, 4)
    if rule == S.SCORE:
        return C.as_score(text)
    if rule == S.SCORE_OR_ZERO:
        return C.as_score(text, missing_zero=True)
    if rule == S.TIMESTAMP:
        return C.as_timestamp(text)
    if rule == S.MASK_NAME:
        return C.mask_name(text)
    if rule == S.MASK_PHONE:
        return C.mask_phone(text)
    if rule == S.MASK_PASSWORD:
        return C.mask_password(text)
    raise ValueError(f"unknown column rule {rule}")


def parse_log(lines: DataFrame, spec: S.LogSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of one detail table from a line DataFrame.

    ``lines`` has a ``line`` column (and ``log`` when the source mixes logs).
    Columns named in ``keep`` (such as ``landed``) are carried through
    in front of the stored columns.
    """
    lines = lines.where(F.col("line").isNotNull())
    if spec.log is not None:
        lines = lines.where(F.col("log") == spec.log)
    parsed = parse_lines(lines.select(*keep, "line"), spec.json_keys)
    obj, line = F.col("j"), F.col("line")
    objects = parsed.where(obj.isNotNull())
    projected = [column_expr(c, obj, line).cast(S.SPARK_TYPES[c.rule]).alias(c.name) for c in spec.columns]
    return objects.select(*keep, *projected)


def ingest(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Typed rows of detail table ``table`` parsed from the landed tables under ``root``."""
    spec = S.SPECS[table]
    return parse_log(read_raw(spark, root, spec.source), spec)
