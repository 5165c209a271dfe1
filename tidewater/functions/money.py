"""Exact currency conversion to US dollars.

A rate is units of ``dst_currency`` per one ``src_currency``. All amounts are
decimals; nothing goes through floating point.

* USD-based quotes: ``amount / rate(USD->X)``. The exact quotient is rounded
  half away from zero to 6 places, then to cents. Spark's decimal division
  stops at 14 places, which could round twice, so the quotient is computed
  with integer arithmetic on unscaled values.
* EUR-based quotes: ``amount * rate(EUR->USD)`` for euros and
  ``amount * (rate(EUR->USD) / rate(EUR->X))`` for other currencies; the
  cross rate carries 20 places and the product is rounded to 6, then to 2.
  Spark's decimal typing gives exactly these scales.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
RATE_TYPE = "decimal(18,8)"
SUPPORTED_BASES = ("USD", "EUR")


def _floor_div(n: Column, d: Column) -> Column:
    """Exact floor(n / d) for non-negative integral decimals n and positive d.

    Without the remainder the quotient is whole, so it needs no rounding. Calls
    are nested, and in one branch of a condition Spark works out every mention of
    an argument anew, so each is named as seldom as possible.
    """
    return ((n - n % d) / d).cast("decimal(38,0)")


def divide_half_up_6_then_2(amount: Column, rate: Column) -> Column:
    """round(round(amount / rate, 6), 2), both half away from zero, exactly."""
    a = F.abs(amount * 100).cast("decimal(38,0)")  # cents
    r = (rate * 100000000).cast("decimal(38,0)")  # rate in units of 1e-8
    n = a * F.lit(10**12).cast("decimal(38,0)")  # quotient in 1e-6 units = n / r
    micro = _floor_div(n * 2 + r, r * 2)  # half-up at 6 places
    cents = _floor_div(micro + 5000, F.lit(10000).cast("decimal(38,0)"))
    sign = F.when(amount < 0, -1).otherwise(1)
    return (cents * sign / 100).cast(AMOUNT_TYPE)


def multiply_half_up_6_then_2(amount: Column, factor: Column) -> Column:
    """amount * factor rounded to 6 places, then to cents (half away from zero)."""
    return (amount * factor).cast("decimal(38,6)").cast(AMOUNT_TYPE)


def usd_amount(
    amount: Column,
    currency: Column,
    base: str,
    rate_to_currency: Column,
    eur_to_usd: Column | None = None,
) -> Column:
    """US dollar amount of a sale for one choice of quote base.

    ``rate_to_currency`` is the day's ``rate(base -> currency)``; with base
    EUR, ``eur_to_usd`` is the day's ``rate(EUR -> USD)``. A missing rate
    gives NULL; an unsupported base gives NULL for every row.
    """
    if base == "USD":
        return (
            F.when(currency == "USD", amount.cast(AMOUNT_TYPE))
            .otherwise(divide_half_up_6_then_2(amount, rate_to_currency))
        )
    if base == "EUR":
        if eur_to_usd is None:
            raise ValueError("EUR-based conversion needs the EUR->USD rate")
        cross = eur_to_usd / rate_to_currency  # decimal(38,20)
        return (
            F.when(currency == "USD", amount.cast(AMOUNT_TYPE))
            .when(currency == "EUR", multiply_half_up_6_then_2(amount, eur_to_usd))
            .otherwise(multiply_half_up_6_then_2(amount, cross))
        )
    return F.lit(None).cast(AMOUNT_TYPE)
