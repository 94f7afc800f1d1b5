"""Reproducible Bernoulli sampling.

Each row is kept or dropped from a hash of its key and the seed, so the same seed and input give
the same rows however the data is partitioned, and strata need no coordination: every stratum is
sampled at the same rate independently, with no shuffle at all.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Resolution of the hash-derived uniform draw: 2^52 buckets.
_BUCKETS = 1 << 52


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by (seed, key)."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    draw = F.pmod(F.xxhash64(F.lit(int(seed)), df[key]), F.lit(_BUCKETS)) / F.lit(float(_BUCKETS))
    return df.where(draw < F.lit(fraction))
