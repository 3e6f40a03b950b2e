"""Exact means and sums against rational arithmetic on generated groups."""

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eodlake.functions.columns import exact_mean, exact_sum, rnd

# Values with four decimal places, as daily returns carry after rounding.
four_places = st.integers(min_value=-2_000_000, max_value=2_000_000).map(lambda u: u / 10_000)
groups = st.lists(st.lists(st.one_of(st.none(), four_places), min_size=1, max_size=30), min_size=1, max_size=40)


def half_away(q: Fraction, places: int) -> float:
    d = Decimal(q.numerator) / Decimal(q.denominator)
    return float(d.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


@settings(max_examples=15, deadline=None)
@given(groups)
def test_exact_mean_matches_rational_mean(spark, data):
    rows = [(g, v) for g, values in enumerate(data) for v in values]
    df = spark.createDataFrame(rows, "g int, v double").repartition(3)
    got = {r.g: (r.m4, r.m2, r.s) for r in df.groupBy("g").agg(
        exact_mean("v", 4, 4).alias("m4"), exact_mean("v", 4, 2).alias("m2"),
        exact_sum("v").alias("s")).collect()}
    for g, values in enumerate(data):
        present = [Fraction(round(v * 10_000), 10_000) for v in values if v is not None]
        if not present:
            assert got[g] == (None, None, None)
            continue
        mean = sum(present) / len(present)
        assert got[g][0] == half_away(mean, 4)
        assert got[g][1] == half_away(mean, 2)
        assert got[g][2] == float(sum(present))


def python_rnd(x: float, places: int) -> float:
    """Half away from zero on the scaled double, as the column helper does."""
    scaled = Decimal(repr(x * float(10**places))).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    return float(scaled) / float(10**places)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.floats(-1e6, 1e6, allow_nan=False), st.integers(-10**6, 10**6).map(lambda u: u / 2000)),
                min_size=1, max_size=80))
def test_rounding_matches_decimal_half_up_of_the_scaled_value(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [tuple(r) for r in df.select(rnd("v", 4), rnd("v", 2), rnd("v", 0)).collect()]
    assert got == [(python_rnd(v, 4), python_rnd(v, 2), python_rnd(v, 0)) for v in values]
