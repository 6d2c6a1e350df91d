"""Row hashing for sampling and fingerprinting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT_COLUMNS = ["fingerprint_high", "fingerprint_low"]


def row_hash(seed: int, columns: Sequence[Column]) -> Column:
    """Return a 64-bit row hash. Null flags are hashed too, because ``xxhash64`` skips nulls."""
    return F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))


def fingerprint_columns(columns: Sequence[Column]) -> dict[str, Column]:
    """Build ``FINGERPRINT_COLUMNS``, a 128-bit hash to shuffle instead of the full row.

    The probability of any collision among a trillion distinct rows is about 1e-15.
    """
    return {
        name: row_hash(seed, columns)
        for seed, name in enumerate(FINGERPRINT_COLUMNS, 1)
    }
