"""Deterministic pseudo-random numbers derived from a hash of each row's key.

``rand``, ``sample`` and ``randomSplit`` depend on row position, so their results change when the
input is reordered, repartitioned or recomputed after executor loss. Hashing the key avoids this.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F


def resolve_seed(seed: int | None) -> int:
    """Return ``seed``, or a new random seed if it is ``None``."""
    return secrets.randbits(62) if seed is None else seed


def uniform(key_col: str, seed: int | Column, salt: str) -> Column:
    """Return a uniform value in [0, 1) per key, independent across seeds and salts."""
    key_hash = F.xxhash64(F.lit(salt), F.lit(seed).cast("bigint"), F.col(key_col))
    return F.shiftrightunsigned(key_hash, 11) / 2.0**53
