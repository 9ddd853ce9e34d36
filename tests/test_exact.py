"""Exact rounding of fractions, checked against Python's exact rationals."""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from tillroll.functions.exact import round_ratio


def _expected(n: int, d: int, places: int) -> Decimal:
    f = Fraction(n, d) * 10**places
    magnitude = int((abs(f) * 2 + 1) // 2)
    return Decimal(magnitude if f >= 0 else -magnitude).scaleb(-places)


def test_round_ratio_matches_exact_rationals(spark):
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        d = rng.choice([1, 2, 3, 4, 7, 8, 16, 40, 1000, -3, -8, 999_999_937, 10**12 + 39])
        n = rng.randint(-(10**6), 10**6) * rng.choice([1, 5, 125, 10**7])
        if i % 3 == 0:
            # Exact half-way cases at two places.
            n = (2 * rng.randint(-1000, 1000) + 1) * d
        rows.append((n, d))
    rows += [(5, 0), (0, 7), (None, 3), (3, None)]
    df = spark.createDataFrame(rows, "n long, d long")
    out = df.select("n", "d", round_ratio(F.col("n"), F.col("d"), 2).alias("r2"), round_ratio(F.col("n"), F.col("d"), 6).alias("r6"))
    for n, d, r2, r6 in out.collect():
        if n is None or d is None or d == 0:
            assert r2 is None and r6 is None
            continue
        assert r2 == _expected(n, d, 2), (n, d, r2)
        assert r6 == _expected(n, d, 6), (n, d, r6)


def test_half_cent_rounds_away_from_zero(spark):
    df = spark.createDataFrame([(1, 200), (-1, 200), (1, 8), (-3, 8)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [Decimal("0.01"), Decimal("-0.01"), Decimal("0.13"), Decimal("-0.38")]
