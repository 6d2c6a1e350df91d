"""Join a fact table to a lookup table when the join keys may be skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from careflow.operators.skew import HotKeys
from careflow.session import checkpoint, run_with_metrics

BROADCAST_THRESHOLD_BYTES = 64 * 1024 * 1024

# A key is hot if it accounts for more than 1 / _NUM_PARTS of the fact rows.
_NUM_PARTS = 2_000


def estimate_total_bytes(schema: StructType) -> Column:
    """Return an aggregate that estimates the total in-memory size of the columns in ``schema``."""
    non_numeric_cols = [
        field.name for field in schema if not isinstance(field.dataType, NumericType)
    ]
    concatenated = F.concat_ws(
        "", *[F.col(name).cast("string") for name in non_numeric_cols]
    )
    words_per_row = 1 + len(schema) + len(non_numeric_cols)
    return F.coalesce(F.sum(F.octet_length(concatenated) + 8 * words_per_row), F.lit(0))


class LookupTable:
    """A lookup table that is checkpointed and sized once, then reused across joins.

    Up to ``broadcast_bytes`` it is broadcast, so the fact table is not shuffled. Larger tables use a
    shuffle join with salted hot keys. In neither case does one task receive all rows of a hot key.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    ) -> None:
        self.rows, (size_bytes,) = run_with_metrics(
            checkpoint, rows, estimate_total_bytes(rows.schema)
        )
        self.keys = list(keys)
        self.is_small = size_bytes <= broadcast_bytes

    def join_to(self, fact_df: DataFrame, how: str = "inner") -> DataFrame:
        """Return the inner or left join of ``fact_df`` with this table."""
        if how not in ("inner", "left"):
            raise ValueError(f"a lookup join is 'inner' or 'left', not {how!r}")
        if self.is_small:
            return fact_df.join(F.broadcast(self.rows), self.keys, how)
        hot_keys = HotKeys(fact_df, self.keys, _NUM_PARTS)
        return (
            hot_keys.deal(fact_df)
            .join(hot_keys.copy(self.rows), [*self.keys, "_salt"], how)
            .drop("_salt")
        )


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Join ``fact_df`` to ``lookup_df`` through a single-use :class:`LookupTable`."""
    return LookupTable(lookup_df, keys, broadcast_bytes).join_to(fact_df, how)
