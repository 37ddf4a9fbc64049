"""Small fixed-width vector arithmetic unrolled into plain column expressions, so it stays inside
whole-stage code generation instead of interpreted higher-order functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def element(arr: Column, j: int) -> Column:
    return F.get(arr, j)


def squared_distance(arr: Column, centre: list[float] | list[Column], dim: int) -> Column:
    total = None
    for j in range(dim):
        c = centre[j] if isinstance(centre[j], Column) else F.lit(float(centre[j]))
        d = element(arr, j) - c
        total = d * d if total is None else total + d * d
    return total
