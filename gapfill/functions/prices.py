"""Price and volume arithmetic shared by the daily, intraday and trade jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL so that averages, ranks and comparisons skip it."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def pct_change(new, old) -> Column:
    """((new - old) / old) * 100 in doubles; NULL if an input is NULL or old is 0."""
    n, o = _col(new), _col(old)
    return F.try_divide(n - o, o) * F.lit(100.0)


def recovery_target(prev_close, open_, remaining: float) -> Column:
    """Price at which ``remaining`` of the opening gap is still open.

    prev_close + remaining * (open - prev_close); with remaining 0.2 the
    target sits at 80% recovery.
    """
    p, o = _col(prev_close), _col(open_)
    return p + F.lit(float(remaining)) * (o - p)


def safe_ratio(num, den) -> Column:
    """num / den as double; NULL when either is NULL or den is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
