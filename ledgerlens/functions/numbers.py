"""Numeric expressions: money sums, guarded ratios, clipping and number labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money has two decimals. Summing it as a decimal keeps totals exact and
# independent of how rows are split across partitions, which double sums are not.
MONEY = "decimal(18,2)"
# Report values are sums of money and can exceed a single amount's range.
MONEY_RESUM = "decimal(28,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """A money column as an exact two-decimal value."""
    return _col(c).cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Exact sum of a money column (NULLs skipped, NULL when all are NULL)."""
    return F.sum(money(c))


def money_resum(c: Column | str) -> Column:
    """Exact sum of money already aggregated once (report revenue), as a double.

    Report values are sums of two-decimal amounts, so they convert to a wide
    decimal without loss; summing them exactly makes the total independent of
    the order in which rows arrive.
    """
    return F.sum(_col(c).cast(MONEY_RESUM)).cast("double")


def safe_ratio(num: Column | str, den: Column | str, scale: float = 1.0) -> Column:
    """``scale * num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    ratio = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    return ratio if scale == 1.0 else ratio * F.lit(scale)


def signed_infinite_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` where a zero ``den`` gives +/-infinity by the sign of ``num``.

    A zero over zero, and any NULL input, gives NULL. This is the float
    division of array libraries, with their NaN turned into NULL so that no
    comparison downstream can see it.
    """
    n, d = _col(num).cast("double"), _col(den).cast("double")
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(d == 0, F.when(n > 0, F.lit(float("inf"))).when(n < 0, F.lit(float("-inf"))))
        .otherwise(F.try_divide(n, d))
    )


def pct_change(current: Column | str, previous: Column | str) -> Column:
    """Percentage change ``(current / previous - 1) * 100``.

    A zero ``previous`` gives +/-infinity by the sign of ``current`` (NULL when
    both are 0); a NULL on either side gives NULL.
    """
    return (signed_infinite_ratio(current, previous) - F.lit(1.0)) * F.lit(100.0)


def scaled_magnitude(c: Column | str, multiplier: float = 1.0, divisor: float = 1.0, lo: float = 0.0,
                     hi: float = 100.0) -> Column:
    """``|c| * multiplier / divisor`` clipped to ``[lo, hi]``; NULL stays NULL, infinity clips to ``hi``.

    The NULL guard matters: ``least(NULL, 100)`` is 100 in Spark.
    """
    x = _col(c)
    scaled = F.abs(x)
    if multiplier != 1.0:
        scaled = scaled * F.lit(multiplier)
    if divisor != 1.0:
        scaled = scaled / F.lit(divisor)
    return F.when(x.isNotNull(), F.least(F.greatest(scaled, F.lit(lo)), F.lit(hi)))


def fixed_decimals(c: Column | str, decimals: int) -> Column:
    """Fixed-point text with ``decimals`` digits and no grouping: ``-35.2``, ``9900.0``, ``inf``.

    Rounding is half to even on the exact binary value, as printf-style
    formatting does. NULL gives NULL.
    """
    return grouped_number(c, decimals, grouping=False)


def grouped_number(c: Column | str, decimals: int, grouping: bool = True) -> Column:
    """Fixed-point text with comma thousands separators: ``1,234,568``.

    Infinities print as ``inf`` and ``-inf``. NULL gives NULL.
    """
    x = _col(c).cast("double")
    text = F.format_number(x, decimals)
    if not grouping:
        text = F.regexp_replace(text, ",", "")
    return (
        F.when(x == F.lit(float("inf")), F.lit("inf"))
        .when(x == F.lit(float("-inf")), F.lit("-inf"))
        .otherwise(text)
    )


def currency_label(c: Column | str) -> Column:
    """Compact money label: ``$1.23B`` from 1e9, ``$4.5M`` from 1e6, else ``$12,345``.

    The suffix is chosen on the unrounded value, so 999,999,999 reads
    ``$1000.0M``; negative values never get a suffix (``$-2,000,000``).
    """
    x = _col(c).cast("double")
    return (
        F.when(x >= F.lit(1e9), F.concat(F.lit("$"), fixed_decimals(x / F.lit(1e9), 2), F.lit("B")))
        .when(x >= F.lit(1e6), F.concat(F.lit("$"), fixed_decimals(x / F.lit(1e6), 1), F.lit("M")))
        .when(x.isNotNull(), F.concat(F.lit("$"), grouped_number(x, 0)))
    )
