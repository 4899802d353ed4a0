"""Exact, deterministic stratified sampling."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, xxhash64

from scorebook.operators.groups import aggregate
from scorebook.operators.ordered import Ordering, with_running_totals

# Number of leading hash bits used to split a stratum into blocks of roughly equal size.
SAMPLE_BLOCK_BITS = 16


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, share: float, seed: int
) -> DataFrame:
    """Sample exactly ceil(n * share) rows from each stratum of n rows and add their sampling `weight`.

    Rows are ranked by a hash of the seed and their unique `key`, so the sample is unaffected by
    input order or task retries. The strata columns must not be null.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {share}")
    numerator, denominator = Fraction(str(share)).as_integer_ratio()
    quota_sql = f"(cast(_size AS decimal(19)) * {numerator} + {denominator - 1}) div {denominator}"
    quotas = aggregate(df, strata, _size=count("*")).withColumn(
        "_quota", expr(quota_sql)
    )

    hashed = df.withColumn("_draw", xxhash64(lit(seed), key))
    hash_ordering = Ordering(
        tuple(strata), ("_draw", key), f"shiftright(_draw, {64 - SAMPLE_BLOCK_BITS})"
    )
    sampled = with_running_totals(hashed, hash_ordering, quotas, _place=lit(1)).where(
        "_place <= _quota"
    )
    return sampled.select(*df.columns, expr("_size / _quota AS weight"))
