"""Summary statistics of numeric columns with exact, interpolated quartiles.

Count, mean, sample standard deviation, min and max come from one aggregation. Quartiles
must be exact (the value at position ``q * (count - 1)`` in sorted order, interpolated
between neighbours), which Spark's exact ``percentile`` can only give by holding every
distinct value of a column in one task. Instead the needed order statistics are found by
distributed selection: each round counts the values of every target's candidate range in
a fixed number of equal-width buckets (one aggregation over all columns at once), keeps the
bucket holding the target rank, and stops once a bucket holds a single distinct value.
Only the small bucket histograms reach the driver, so memory is independent of the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillroll.functions.missing import quote_name

QUARTILES = (0.25, 0.5, 0.75)
BUCKETS = 4096
MAX_ROUNDS = 40


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def _stack(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value) for every non-NULL value of ``cols``, as doubles."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("value")) for c in cols])
    )
    return df.select(pairs.alias("p")).select("p.column_name", "p.value").where(F.col("value").isNotNull())


def order_statistics(df: DataFrame, targets: dict[tuple[str, int], tuple[float, float]]) -> dict[tuple[str, int], float]:
    """Exact k-th smallest value (0-based ``k``) of each column, for each ``(column, k)`` target.

    ``targets`` maps each target to the column's (min, max), which bound the search. Targets
    that share a column and a candidate range share one histogram, so the first round builds
    one histogram per column however many ranks are wanted.
    """
    spark = df.sparkSession
    stacked = _stack(df, sorted({c for c, _ in targets}))
    # Per target: lo, hi of the candidate range and the count of values below lo.
    state = {t: (lo, hi, 0) for t, (lo, hi) in targets.items()}
    found: dict[tuple[str, int], float] = {}
    for _ in range(MAX_ROUNDS):
        for t, (lo, hi, _below) in state.items():
            if t not in found and lo == hi:
                found[t] = lo
        open_targets = [t for t in state if t not in found]
        if not open_targets:
            break
        requests: dict[tuple[str, float, float], int] = {}
        for t in open_targets:
            lo, hi, _below = state[t]
            requests.setdefault((t[0], float(lo), float(hi)), len(requests))
        rows = [(i, c, lo, hi, (hi - lo) / BUCKETS) for (c, lo, hi), i in requests.items()]
        ranges = F.broadcast(
            spark.createDataFrame(rows, "request long, column_name string, lo double, hi double, width double")
        )
        in_range = stacked.join(ranges, "column_name").where((F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi")))
        bucket = F.least(F.floor((F.col("value") - F.col("lo")) / F.col("width")), F.lit(BUCKETS - 1)).cast("int")
        hist = (
            in_range.groupBy("request", bucket.alias("bucket"))
            .agg(F.count("*").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"))
            .collect()
        )
        by_request: dict[int, list] = {}
        for r in hist:
            by_request.setdefault(r["request"], []).append(r)
        for t in open_targets:
            lo, hi, below = state[t]
            buckets = sorted(by_request.get(requests[(t[0], float(lo), float(hi))], []), key=lambda r: r["bucket"])
            seen = below
            for r in buckets:
                if seen + r["n"] > t[1]:
                    state[t] = (r["lo"], r["hi"], seen)
                    break
                seen += r["n"]
    missing = [t for t in state if t not in found]
    if missing:
        raise RuntimeError(f"order statistics did not converge for {missing}")
    return found


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None, quantiles: Sequence[float] = QUARTILES) -> DataFrame:
    """One row per numeric column: count, mean, std (sample), min, quartiles and max.

    Quartile ``q`` is the value at position ``q * (count - 1)`` of the sorted non-NULL values,
    linearly interpolated; std is NULL below two values.
    """
    spark = df.sparkSession
    cols = list(cols) if cols is not None else numeric_columns(df)
    aggs = []
    for c in cols:
        v = f"CAST({quote_name(c)} AS DOUBLE)"
        aggs += [
            f"count({v}) AS {quote_name(c + '__n')}",
            f"avg({v}) AS {quote_name(c + '__mean')}",
            f"stddev_samp({v}) AS {quote_name(c + '__std')}",
            f"min({v}) AS {quote_name(c + '__min')}",
            f"max({v}) AS {quote_name(c + '__max')}",
        ]
    basic = df.selectExpr(*aggs).first()
    targets: dict[tuple[str, int], tuple[float, float]] = {}
    for c in cols:
        n = basic[f"{c}__n"]
        for q in quantiles:
            if n:
                pos = q * (n - 1)
                for k in {math.floor(pos), min(math.floor(pos) + 1, n - 1)}:
                    targets[(c, k)] = (basic[f"{c}__min"], basic[f"{c}__max"])
    stats = order_statistics(df, targets) if targets else {}
    rows = []
    for c in cols:
        n = basic[f"{c}__n"]
        qs = []
        for q in quantiles:
            if not n:
                qs.append(None)
                continue
            pos = q * (n - 1)
            k = math.floor(pos)
            lo_v = stats[(c, k)]
            hi_v = stats[(c, min(k + 1, n - 1))]
            qs.append(lo_v + (hi_v - lo_v) * (pos - k))
        std = basic[f"{c}__std"] if n and n >= 2 else None
        if std is not None and math.isnan(std):
            std = None
        rows.append((c, int(n), basic[f"{c}__mean"], std, basic[f"{c}__min"], *qs, basic[f"{c}__max"]))
    names = ", ".join(f"p{int(round(q * 100))} double" for q in quantiles)
    schema = f"column_name string, count bigint, mean double, std double, min double, {names}, max double"
    return spark.createDataFrame(rows, schema)
