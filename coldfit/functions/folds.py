"""Deterministic assignment of rows to cross-validation folds.

A row's fold depends only on its key, never on partitioning or row order. Assignments are
therefore stable across task retries and cluster sizes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from coldfit.functions.numeric import column

DEFAULT_FOLDS = 5
DEFAULT_SEED = 42


@dataclass(frozen=True, eq=False)
class Folds:
    """The fold ``count`` and an expression for each row's fold ``number``, from 0 to ``count - 1``."""

    number: Column
    count: int

    def __post_init__(self) -> None:
        if self.count < 2:
            raise ValueError(f"Validation needs at least two folds, got {self.count}.")


def modulo_folds(key: str, count: int = DEFAULT_FOLDS) -> Folds:
    """Assign folds by integer key modulo ``count``, which is easy to reproduce in other tools."""
    return Folds(F.pmod(column(key), F.lit(count)).cast("int"), count)


def hashed_folds(
    key: str | Column, count: int = DEFAULT_FOLDS, seed: int = DEFAULT_SEED
) -> Folds:
    """Assign folds by hashing a key of any type, avoiding bias from patterns in key generation."""
    return Folds(F.pmod(seeded_hash(key, seed), F.lit(count)).cast("int"), count)


def seeded_hash(key: str | Column, seed: int) -> Column:
    """Return a 64-bit hash that depends only on the key and the seed."""
    return F.xxhash64(F.lit(seed), column(key))


def seeded_uniform(key: str | Column, seed: int) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on the key and the seed."""
    return F.shiftrightunsigned(seeded_hash(key, seed), 11) / float(2**53)
