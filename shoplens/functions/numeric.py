"""Money sums, exact half-up rates, missing-value tests and price bands.

Money is summed as decimal(18,2), so totals are exact and do not depend on row
order. A group with a price that this type can't hold (from 1e16 up, infinite,
or finer than a cent) is summed as doubles instead, so that no price is lost.
Rounded ratios are computed in whole numbers, so half-way cases round up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# Lower bounds of the price bands; the last band is open-ended.
PRICE_BAND_EDGES = (50, 100, 200, 500, 1000)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c, dtype: T.DataType | None = None, blank: bool = False) -> Column:
    """NULL, or NaN for floating columns, or optionally the empty string."""
    c = _col(c)
    test = c.isNull()
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        test = test | F.isnan(c)
    if blank and isinstance(dtype, T.StringType):
        test = test | (c == F.lit(""))
    return test


def usable_price(c="price") -> Column:
    """The price, or NULL when it is NULL or NaN."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def money(c="price") -> Column:
    """A usable price as decimal(18,2); NULL when missing or not a whole number of cents in range."""
    m = usable_price(c).try_cast(MONEY)
    return F.when(m.cast("double") == usable_price(c), m)


def _all_exact(c) -> Column:
    return F.count(money(c)) == F.count(usable_price(c))


def money_sum(c="price") -> Column:
    """Sum of usable prices as a double, exact where all are money; NULL when none is usable."""
    return F.when(_all_exact(c), F.sum(money(c)).cast("double")).otherwise(F.sum(usable_price(c)))


def money_mean(c="price") -> Column:
    """Mean of usable prices (their sum over their count); NULL when none is usable."""
    return money_sum(c) / F.nullif(F.count(usable_price(c)), F.lit(0))


def half_up_quotient(num, den, scale: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals.

    Both operands are integral, of up to 31 and 20 digits. The remainder is taken off before dividing, so the
    rounding is exact. NULL when ``den`` is 0 or NULL.
    """
    num, den = _col(num).cast("decimal(31,0)"), _col(den).cast("decimal(20,0)")
    factor = 10**scale
    whole, parts = F.abs(num) * F.lit(2 * factor) + F.abs(den), F.nullif(F.abs(den) * F.lit(2), F.lit(0))
    mag = (whole - whole % parts) / parts
    sign = F.when((num < 0) != (den < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(den != 0, (sign * mag).cast("double") / F.lit(float(factor)))


def safe_rate(num, den, scale: int = 2) -> Column:
    """Percentage ``100 * num / den``, rounded half up; NULL on a zero denominator."""
    return half_up_quotient(_col(num).cast("decimal(20,0)") * F.lit(100), den, scale)


def money_mean_rounded(c="price", scale: int = 2) -> Column:
    """Mean of usable prices rounded half up to ``scale`` decimals; NULL when none."""
    m = money(c)
    exact = half_up_quotient(F.sum(m) * F.lit(100), F.count(m) * F.lit(100), scale)
    return F.when(_all_exact(c), exact).otherwise(F.round(money_mean(c), scale))


def price_band(c="price", edges=PRICE_BAND_EDGES) -> Column:
    """Band label: ``0-50`` (below the first edge, negatives too) ... ``1000+``; ``unknown`` when missing."""
    c = _col(c)
    expr = F.when(c.isNull() | F.isnan(c), F.lit("unknown"))
    lower = 0
    for edge in edges:
        expr = expr.when(c < F.lit(edge), F.lit(f"{lower}-{edge}"))
        lower = edge
    return expr.otherwise(F.lit(f"{lower}+"))


def price_band_order(c="price", edges=PRICE_BAND_EDGES) -> Column:
    """Sort position of the band: by lower bound, ``unknown`` last."""
    c = _col(c)
    expr = F.when(c.isNull() | F.isnan(c), F.lit(len(edges) + 1))
    for i, edge in enumerate(edges):
        expr = expr.when(c < F.lit(edge), F.lit(i))
    return expr.otherwise(F.lit(len(edges)))
