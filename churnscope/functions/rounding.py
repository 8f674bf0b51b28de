"""Exact rounding helpers.

Report figures are rounded half up (away from zero) on exact values.
Money is stored as decimal(10,2), so sums of money are exact decimals;
means and rates are ratios of exact integers. Rounding a ratio through a
double can flip a tie, so ``ratio_half_up`` works on integers only:
``round(n / d, k) = sign(n) * ((2 |n| 10^k + d) div 2d) / 10^k`` for d > 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a: Column, b: Column) -> Column:
    """Floor division of non-negative longs, exact while the quotient fits a double."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def ratio_half_up(num: Column | str, den: Column | str, places: int) -> Column:
    """``num / den`` rounded half up to ``places`` decimals, as a double.

    ``num`` and ``den`` must be whole numbers (longs). NULL when ``den`` is
    0 or NULL, as an average over no rows is NULL.
    """
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    scale = 10**places
    q = int_div(F.abs(n) * F.lit(2 * scale) + d, d * F.lit(2))
    value = F.signum(n) * q / F.lit(float(scale))
    return F.when(d > 0, value + F.lit(0.0))


def cents(c: Column | str) -> Column:
    """Exact whole cents of a decimal(…,2) money column, as a long."""
    return (_col(c) * 100).cast("long")


def money(c: Column | str) -> Column:
    """An exact decimal sum of money, as a double (already 2 places)."""
    return _col(c).cast("double")


def round_half_up(c: Column | str, places: int) -> Column:
    """Half-up rounding of a double (Spark rounds the decimal form of the double)."""
    return F.round(_col(c), places)


def rint_places(c: Column | str, places: int) -> Column:
    """Round half to even at ``places`` decimals, as NumPy's ``round`` does."""
    scale = float(10**places)
    return F.rint(_col(c) * scale) / scale


def pct(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """``100 * num / den`` half up to ``places``; for rates from flag sums and counts."""
    return ratio_half_up(_col(num).cast("long") * 100, den, places)
