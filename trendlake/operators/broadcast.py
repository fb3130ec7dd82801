"""Broadcast joins behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Largest table shipped to every executor. The tables broadcast here are bounded
# by the domain (regions x category ids, category documents, re-landed pages);
# beyond the bound the join falls back to a shuffle, split by adaptive skew handling.
BROADCAST_MAX_ROWS = 200_000

# The bound for tables of a few numbers, such as page ids: 256 MB at 64 bytes a row in memory.
BROADCAST_MAX_IDS = (256 << 20) // 64


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint for ``df`` only after counting that it has at most ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
