"""Column expressions shared by the operators. All of them stay inside the JVM."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The white-space characters stripped from labels and CSV header names.
WHITESPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def ustrip(col: Column | str) -> Column:
    """Trim leading and trailing Unicode white space (tab and no-break space included)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(WHITESPACE))


def finite_or_null(col: Column | str) -> Column:
    """NaN, +Infinity and -Infinity become null; finite values and nulls pass through."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.abs(c) < F.lit(float("inf")), c)  # Spark orders NaN above infinity


def is_finite(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def seeded_uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A reproducible uniform draw in [0, 1) tied to a row key.

    The first 13 hex digits of md5('seed:purpose:key...') give a 52-bit integer,
    which divided by 2^52 is uniform. No state, so it is the same on every retry
    of a task and in any partitioning.
    """
    parts = [F.lit(str(seed)), F.lit(purpose)] + [
        (F.col(k) if isinstance(k, str) else k).cast("string") for k in keys
    ]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long") / F.lit(float(2 ** 52))


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows`` rows.

    Above the bound the frame is returned unhinted and Spark plans a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def window_start(ts: Column | str, seconds: int) -> Column:
    """Start of the tumbling window of ``seconds`` aligned to the epoch (UTC)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c)
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))
