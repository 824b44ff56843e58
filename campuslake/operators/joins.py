"""Join strategies for a large, skewed fact against a small dimension.

* ``bounded_broadcast`` ships a side to every task only after checking that
  its rows take at most ``max_bytes``; beyond that the join stays a shuffle
  join (with adaptive skew splitting).
* ``salted_left_join`` spreads each hot key of the fact over ``salts``
  tasks: the fact gets a salt derived from a column of its own (so reruns
  agree), and every dimension row is repeated once per salt.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_BYTES = 256 << 20


def sizes_in_bytes(frames: list[DataFrame]) -> list[int]:
    """Approximate bytes of the rows of each DataFrame, summed where they are read, in a single job."""
    sizes = [
        f.select(F.lit(i).alias("_i"), (F.octet_length(F.to_json(F.struct("*"))) + 8 * len(f.columns)).alias("_bytes"))
        for i, f in enumerate(frames)
    ]
    total = {r["_i"]: r["n"] for r in reduce(DataFrame.unionByName, sizes).groupBy("_i").agg(F.sum("_bytes").alias("n")).collect()}
    return [total.get(i, 0) for i in range(len(frames))]


def fits(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when the rows of ``df`` take at most ``max_bytes``."""
    return sizes_in_bytes([df])[0] <= max_bytes


def bounded_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when its rows take at most ``max_bytes``, else ``df`` unchanged."""
    return F.broadcast(df) if fits(df, max_bytes) else df


def bounded_broadcast_all(frames: list[DataFrame], max_bytes: int = DEFAULT_BROADCAST_BYTES) -> list[DataFrame]:
    """:func:`bounded_broadcast` for several DataFrames, measuring all in one job."""
    return [F.broadcast(f) if size <= max_bytes else f for f, size in zip(frames, sizes_in_bytes(frames))]


def salted_left_join(
    fact: DataFrame,
    dim: DataFrame,
    keys: list[str],
    salt_from: str,
    salts: int = 100,
) -> DataFrame:
    """``fact LEFT JOIN dim USING (keys)`` with hot keys spread over ``salts`` tasks.

    The salt is ``pmod(xxhash64(salt_from), salts)``, so each fact row has a
    fixed salt; each dimension row is exploded to all salts.  The result is
    the same bag of rows as the plain left join.
    """
    salted_fact = fact.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_from)), F.lit(salts)).cast("int"))
    salted_dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    # Salting is a shuffle-join strategy: keep it one even when the dimension is small.
    return salted_fact.join(salted_dim.hint("merge"), [*keys, "_salt"], "left").drop("_salt")
