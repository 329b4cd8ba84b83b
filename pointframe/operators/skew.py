"""Broadcast and salting utilities for joins and aggregations on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, pmod
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from pointframe.runtime import materialize

BROADCAST_BYTES = 16 << 20
ROWS_PER_SALT = 100_000
MAX_SALTED_KEYS = 100_000
_PROBE_FRACTION = 0.01


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within ``BROADCAST_BYTES``. Evaluates ``df`` once."""
    size_exprs = [str(8 * (len(df.columns) + 2))] + [
        f"coalesce(octet_length(string(`{field.name}`)), 0)"
        for field in df.schema
        if isinstance(
            field.dataType, (ArrayType, BinaryType, MapType, StringType, StructType)
        )
    ]
    return (
        df.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0
    ) <= BROADCAST_BYTES


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with too many rows for one task, with the number of salt buckets each needs in ``_salts``.

    Frequencies are estimated from a sample, as they only affect load balancing: a missed key is still
    processed, unsalted. A hot key must also hold over 1 / ``MAX_SALTED_KEYS`` of all rows, which keeps the
    result small enough to broadcast. It is materialized so that all consumers see the same keys.
    """
    sample = df.select(*keys).sample(_PROBE_FRACTION, seed=1)
    samples_per_salt = _PROBE_FRACTION * ROWS_PER_SALT
    threshold = sample.selectExpr(
        f"greatest(count(*) / {MAX_SALTED_KEYS}, {samples_per_salt})"
    ).scalar()
    hot_keys = sample.groupBy(*keys).count().filter(col("count") > threshold)
    return materialize(
        hot_keys.selectExpr(*keys, f"int(ceil(count / {samples_per_salt})) AS _salts")
    )


def with_salt(df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_salts`` and a ``_salt`` column that splits each hot key into even buckets and is 0 for other keys."""
    salt = pmod(F.hash(*df.columns), expr("coalesce(_salts, 1)"))
    return df.join(broadcast(hot_keys), list(keys), "left").withColumn("_salt", salt)


def replicate_for_salts(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replicate each row once per ``_salt`` value of its key, to join with the output of ``with_salt``."""
    salts = expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
    return (
        df.join(broadcast(hot_keys), list(keys), "left")
        .withColumn("_salt", salts)
        .drop("_salts")
    )


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` table with few rows per key (inner, left, semi or anti).

    The lookup table is broadcast if it is small enough. Otherwise hot keys are salted and their lookup
    rows replicated. Both sides may be evaluated twice, so materialize expensive inputs first.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), keys, how)
    hot_keys = find_hot_keys(df, keys)
    salted = with_salt(df, hot_keys, keys).drop("_salts")
    replicated = replicate_for_salts(lookup, hot_keys, keys)
    # Reverse the coarse-to-fine join keys: Spark sorts fastest when the first key has the highest cardinality.
    joined = salted.join(replicated.hint("merge"), [*keys[::-1], "_salt"], how)
    return joined.select(*keys, *joined.columns[len(keys) + 1 :])
