"""Joins against small tables, broadcast only behind a size check.

Model states (one row per batch), batch lists and offset tables are much smaller than the data but
still grow with it. Each is broadcast only when a bounded count shows at most ``max_rows`` rows;
otherwise the join shuffles on its keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_STATE_ROWS = 200_000


def sized_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_STATE_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows, else unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_batch_state(
    rows: DataFrame, state: DataFrame, batch_col: str = "batch_id", max_broadcast_rows: int = MAX_BROADCAST_STATE_ROWS
) -> DataFrame:
    return rows.join(sized_broadcast(state, max_broadcast_rows), batch_col, "left")
