"""Seeded random draws as columns.

Each draw hashes (seed, key, field name), so a value depends only on its key and
never on partitioning, ordering or retries: a lost task recomputes the same rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPAN = 1 << 53


def uniform01(seed: int, key: Column, name: str) -> Column:
    """Uniform double in [0, 1)."""
    return F.pmod(F.xxhash64(F.lit(seed), key, F.lit(name)), F.lit(_SPAN)).cast("double") / F.lit(float(_SPAN))


def randint(seed: int, key: Column, name: str, low: int, high: int) -> Column:
    """Integer uniform in [low, high], both ends included."""
    return (F.lit(low) + F.floor(uniform01(seed, key, name) * F.lit(high - low + 1))).cast("int")


def uniform(seed: int, key: Column, name: str, low: float, high: float, decimals: int | None = None) -> Column:
    x = F.lit(low) + uniform01(seed, key, name) * F.lit(high - low)
    return F.bround(x, decimals) if decimals is not None else x


def choice(seed: int, key: Column, name: str, values: list) -> Column:
    idx = F.floor(uniform01(seed, key, name) * F.lit(len(values))).cast("int") + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def choice_from(seed: int, key: Column, name: str, values: Column) -> Column:
    """A uniform element of an array column (NULL for an empty or NULL array)."""
    idx = F.floor(uniform01(seed, key, name) * F.size(values)).cast("int") + 1
    return F.when(F.size(values) > 0, F.element_at(values, idx))


def bernoulli(seed: int, key: Column, name: str, p: Column | float) -> Column:
    return uniform01(seed, key, name) < (p if isinstance(p, Column) else F.lit(p))


def normal(seed: int, key: Column, name: str, mean: Column, sd: Column) -> Column:
    """Normal draw by the Box-Muller transform of two uniform draws."""
    u1 = F.lit(1.0) - uniform01(seed, key, name + ":u1")
    u2 = uniform01(seed, key, name + ":u2")
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return mean + sd * z
