"""Exact ratio rounding agrees with rational arithmetic, ties included."""

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricemart.functions.numeric import HALF_EVEN, HALF_UP, round_ratio


def expected(n, d, digits, mode):
    if d == 0:
        return None
    x = Fraction(n, d) * 10**digits
    sign = -1 if x < 0 else 1
    x = abs(x)
    q, r = divmod(x.numerator, x.denominator)
    twice = 2 * r
    if mode == HALF_UP:
        q += 1 if twice >= x.denominator else 0
    else:
        q += 1 if twice > x.denominator or (twice == x.denominator and q % 2 == 1) else 0
    return sign * q / 10**digits if q else 0.0


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-10**12, 10**12), st.integers(-10**6, 10**6)), min_size=1, max_size=40
    )
)
def test_round_ratio_matches_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    out = df.select(
        "n",
        "d",
        round_ratio(F.col("n"), F.col("d"), 2, HALF_UP).alias("up"),
        round_ratio(F.col("n"), F.col("d"), 1, HALF_EVEN).alias("even"),
    ).collect()
    for row in out:
        assert row.up == expected(row.n, row.d, 2, HALF_UP)
        assert row.even == expected(row.n, row.d, 1, HALF_EVEN)


def test_documented_ties(spark):
    df = spark.createDataFrame([(40005, 1000), (625, 100), (-625, 100)], "n long, d long")
    rows = df.select(
        round_ratio(F.col("n"), F.col("d"), 2, HALF_UP).alias("up2"),
        round_ratio(F.col("n"), F.col("d"), 2, HALF_EVEN).alias("even2"),
        round_ratio(F.col("n"), F.col("d"), 1, HALF_UP).alias("up1"),
        round_ratio(F.col("n"), F.col("d"), 1, HALF_EVEN).alias("even1"),
    ).collect()
    assert (rows[0].up2, rows[0].even2) == (40.01, 40.0)
    assert (rows[1].up1, rows[1].even1) == (6.3, 6.2)
    assert (rows[2].up1, rows[2].even1) == (-6.3, -6.2)
