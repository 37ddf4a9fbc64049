"""Repeatable pseudo-random numbers derived from a seed and a row key, the same on every run and
partitioning: u = (first 32 bits of md5('<seed>:<key>') + 0.5) / 2^32, uniform in (0, 1)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_uniform(seed: int | str, key: Column) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    high32 = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return (high32 + F.lit(0.5)) / F.lit(4294967296.0)


def is_train(seed: int | str, key: Column, train_share: float = 0.8) -> Column:
    return seeded_uniform(seed, key) < F.lit(train_share)
