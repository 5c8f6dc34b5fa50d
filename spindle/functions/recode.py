"""Value recoding expressions: ranges, prefixes and sign flips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age groups as (label, lower bound, lower inclusive, upper bound): 16 to 35
# inclusive is young, over 35 to 70 adult, over 70 to 100 retiree.
AGE_GROUPS: tuple[tuple[str, int, bool, int], ...] = (
    ("young", 16, True, 35),
    ("adult", 35, False, 70),
    ("retiree", 70, False, 100),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def range_bucket(
    c: Column | str,
    buckets: Sequence[tuple[str, float, bool, float]] = AGE_GROUPS,
    other: str = "other",
) -> Column:
    """Label a number by the first bucket ``(label, lo, lo_inclusive, hi)`` it falls in.

    Upper bounds are inclusive. Values outside every bucket, NULL included,
    get ``other``.
    """
    col = _col(c)
    expr = None
    for label, lo, lo_inclusive, hi in buckets:
        lower = col >= lo if lo_inclusive else col > lo
        cond = lower & (col <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(other) if expr is None else expr.otherwise(other)


def prefix_recode(c: Column | str, prefix: str, match: str, no_match: str) -> Column:
    """``match`` when the text starts with ``prefix`` (case-sensitive), else ``no_match``; NULL stays NULL."""
    col = _col(c)
    return F.when(col.startswith(prefix), F.lit(match)).when(col.isNotNull(), F.lit(no_match))


def negate_in_range(c: Column | str, lo: float, hi: float) -> Column:
    """Flip the sign where ``lo < value < hi`` (both bounds exclusive); NULL stays NULL."""
    col = _col(c)
    return F.when((col > lo) & (col < hi), -col).otherwise(col)
