"""Numeric expressions: the two rounding rules and the partition bucket."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even_exact(c: Column | str) -> Column:
    """Round to one decimal from the exact binary value, exact halves to even.

    This is the rounding of Python's ``round(x, 1)``: 4.25 -> 4.2,
    4.35 -> 4.3 (4.35 is slightly below 4.35 in binary), 4.45 -> 4.5.
    ``p = 8x + 2x`` is 10x rounded once; ``e = 2x - (p - 8x)`` is its exact
    rounding error (Fast2Sum), so ``10x = p + e`` exactly.  When ``p`` lands
    on a half, the sign of ``e`` says on which side the true value lies; a
    zero error is a true tie and ``rint`` sends it to even.
    """
    x = _col(c)
    p = x * 8.0 + x * 2.0
    e = x * 2.0 - (p - x * 8.0)
    fl = F.floor(p).cast("double")
    half = (p - fl) == 0.5
    r = (
        F.when(half & (e > 0), fl + 1.0)
        .when(half & (e < 0), fl)
        .otherwise(F.rint(p))
    )
    return r / 10.0


def round_half_up(c: Column | str) -> Column:
    """Round to one decimal, half up on the shortest decimal form (4.25 -> 4.3)."""
    return F.round(_col(c), 1)


def middle_char_bucket(c: Column | str) -> Column:
    """floor(cp * 22 / 7) for the code point cp at 0-based position length div 2.

    Positions count code points.  The empty string gets bucket 0; null stays
    null.
    """
    k = _col(c)
    n = F.length(k)
    cp = F.ascii(F.substring(k, (F.floor(n / 2) + 1).cast("int"), 1)).cast("bigint")
    return F.when(n == 0, F.lit(0).cast("bigint")).otherwise(F.floor(cp * 22 / 7).cast("bigint"))


def bucket_partition(bucket: Column | str, n_partitions: int) -> Column:
    """Partition id ``bucket mod n`` as a bigint."""
    return F.pmod(_col(bucket), F.lit(n_partitions)).cast("bigint")
