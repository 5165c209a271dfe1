"""Exact USD arithmetic against Python's decimal module on random inputs."""

from decimal import ROUND_HALF_UP, Decimal, getcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.functions.money import divide_half_up_6_then_2, multiply_half_up_6_then_2, usd_amount

getcontext().prec = 80
CENT, MICRO, E20 = Decimal("0.01"), Decimal("0.000001"), Decimal("1e-20")

amounts = st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"), places=2)
rates = st.decimals(min_value=Decimal("0.00000100"), max_value=Decimal("99999.99999999"), places=8)


def _twice(x: Decimal) -> Decimal:
    return x.quantize(MICRO, ROUND_HALF_UP).quantize(CENT, ROUND_HALF_UP)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(amounts, rates, rates), min_size=300, max_size=300))
def test_division_and_cross_rates_match_decimal(spark, cases):
    # add exact half-cent and half-micro ties, which random draws rarely hit
    cases = cases + [(Decimal("0.01"), Decimal("2.00000000"), Decimal("1")), (Decimal("-0.15"), Decimal("0.93"), Decimal("1"))]
    cases += [(Decimal("1.00"), Decimal("0.00000016"), Decimal("1")), (Decimal("100.00"), Decimal("0.79000000"), Decimal("0.87"))]
    df = spark.createDataFrame(cases, "amount decimal(18,2), rate decimal(18,8), other decimal(18,8)")
    out = df.select(
        divide_half_up_6_then_2(F.col("amount"), F.col("rate")).alias("div"),
        multiply_half_up_6_then_2(F.col("amount"), F.col("rate") / F.col("other")).alias("cross"),
        multiply_half_up_6_then_2(F.col("amount"), F.col("rate")).alias("mul"),
    ).collect()
    for (amount, rate, other), row in zip(cases, out):
        want_div = _twice(amount / rate)
        want_cross = _twice(amount * (rate / other).quantize(E20, ROUND_HALF_UP))
        want_mul = _twice(amount * rate)
        big = Decimal("1e16")
        assert row.div == (want_div if abs(want_div) < big else None), (amount, rate)
        assert row.cross == (want_cross if abs(want_cross) < big else None), (amount, rate, other)
        assert row.mul == (want_mul if abs(want_mul) < big else None), (amount, rate)


def test_conversion_repeats_little_work_per_sale(spark):
    # Spark works out each mention in a branch anew, so the divisions written are the divisions done
    df = spark.createDataFrame([(Decimal("1.00"), "GBP", Decimal("0.80000000"))], "amount decimal(18,2), currency string, rate decimal(18,8)")
    out = df.select(usd_amount(F.col("amount"), F.col("currency"), "USD", F.col("rate")).alias("usd"))
    assert out.first().usd == Decimal("1.25")
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(" / ") <= 6
