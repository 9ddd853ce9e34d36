"""Profiling and data-quality audits.

Audits report; they never drop, fill or repair a row. Each returns a DataFrame: a listing of
offending rows (each as often as it occurs) or a small table of counts. Counts over many
columns are fused into one aggregation per table, and duplicate checks use grouping (with
map-side partial aggregation) rather than windows, so a row or key repeated millions of
times is collapsed before any shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.missing import quote_name, sql_literal


# Largest number of copies of one repeated row that a single task emits.
SURPLUS_CHUNK = 100_000


def _cols(df: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in df.columns]


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Missing values per (table_name, column_name), one aggregation pass per table."""
    parts = []
    for name, df in tables.items():
        names = [quote_name(c) for c in df.columns]
        counts = df.selectExpr(*[f"count_if({c} IS NULL) AS {c}" for c in names])
        pairs = ", ".join(f"{sql_literal(c)}, {q}" for c, q in zip(df.columns, names))
        parts.append(
            counts.selectExpr(
                f"{sql_literal(name)} AS table_name",
                f"stack({len(names)}, {pairs}) AS (column_name, null_count)",
            ).selectExpr("table_name", "column_name", "CAST(null_count AS BIGINT) AS null_count")
        )
    return _union(parts)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_counts(df: DataFrame, col: str, count_name: str = "lines", by_value: bool = False) -> DataFrame:
    """Frequency of each non-NULL value of ``col``.

    Most frequent first (ties by value), or in value order with ``by_value``.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias(count_name))
    if by_value:
        return counts.orderBy(col)
    return counts.orderBy(F.col(count_name).desc(), F.col(col).asc())


def flag_counts(df: DataFrame, col: str, count_name: str = "lines") -> DataFrame:
    """Frequency of each value of ``col`` that occurs, NULL included, most frequent first."""
    return df.groupBy(col).agg(F.count("*").alias(count_name)).orderBy(F.col(count_name).desc(), F.col(col))


def distinct_values(df: DataFrame, col: str, limit: int | None = None) -> DataFrame:
    """Distinct values of ``col`` in code-point order with NULL first; the ``limit`` smallest if given."""
    out = df.select(col).distinct().orderBy(F.col(col).asc_nulls_first())
    return out.limit(limit) if limit is not None else out


def duplicate_count(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """One row, ``duplicate_rows``: rows minus distinct rows (or distinct ``keys``), NULLs equal.

    Most rows occur once, so counting them before the shuffle would only fill memory with a whole
    file's rows. Equal rows are brought together and sorted instead, which takes little memory."""
    group = [F.col(f"`{k}`") for k in keys] if keys else _cols(df)
    copy = F.row_number().over(Window.partitionBy(*group).orderBy(group[0]))
    return df.repartition(*group).select(copy.alias("copy")).agg(F.count_if(F.col("copy") > 1).alias("duplicate_rows"))


def surplus_copies(df: DataFrame, chunk: int = SURPLUS_CHUNK) -> DataFrame:
    """For each distinct row that occurs ``c`` times, ``c - 1`` copies of it (a multiset).

    Rows are counted with map-side partial aggregation, so a row repeated millions of times
    reaches the shuffle as one count per task. Its surplus is then cut into chunks of at
    most ``chunk`` copies; only the small chunk descriptors are shuffled, by (row, chunk),
    and each task emits the copies of its own chunks, so a hot row's copies are written by
    many tasks instead of one.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    surplus = df.groupBy(*cols).agg((F.count("*") - 1).alias("_surplus")).where(F.col("_surplus") > 0)
    chunks = F.ceil(F.col("_surplus") / F.lit(chunk)).cast("long")
    described = surplus.select(*cols, "_surplus", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)).alias("_chunk"))
    sized = described.withColumn("_copies", F.least(F.lit(chunk).cast("long"), F.col("_surplus") - F.col("_chunk") * chunk))
    # An explicit partition count: adaptive execution would otherwise merge the small
    # descriptor partitions back into one task.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    spread = sized.repartition(tasks, *cols, F.col("_chunk"))
    return spread.select(*cols, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))).alias("_k")).drop("_k")


def rows_with_repeated_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row whose key occurs in at least two rows, first occurrence included.

    Repeated keys are found by a grouped count and matched back with a semi join (NULL keys
    compare equal), so a hot key never gathers its rows in one window partition; adaptive
    execution broadcasts the repeated keys when few, and splits a skewed key otherwise.
    """
    repeated = df.groupBy(*keys).agg(F.count("*").alias("_n")).where(F.col("_n") > 1)
    repeated = repeated.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(repeated[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return df.join(repeated, cond, "left_semi")


def rows_where_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def _as_of(as_of: dt.date | str | Column | None) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)))


# Row-level audit predicates. Listings keep the rows where one holds; the load report counts
# them, all predicates of a table in one aggregation.

def missing_area() -> Column:
    return F.col("square_meters").isNull()


def missing_open_date() -> Column:
    return F.col("open_date").isNull()


def nonpositive_price() -> Column:
    """Unit cost or unit price at most 0 (a NULL amount does not qualify by itself)."""
    return F.coalesce((F.col("unit_cost_usd") <= 0) | (F.col("unit_price_usd") <= 0), F.lit(False))


# Digits of any script, one or more, and nothing else.
ALL_DIGITS = r"^\p{Nd}+\z"
# Only white space (Unicode-aware), possibly none.
ALL_BLANK = r"(?U)^\s*\z"


def non_numeric_zip() -> Column:
    """Zip present but not made only of digits (blank zips qualify)."""
    zip_code = F.col("zip_code")
    return zip_code.isNotNull() & ~zip_code.rlike(ALL_DIGITS)


def missing_zip() -> Column:
    return F.col("zip_code").isNull()


def blank_zip() -> Column:
    zip_code = F.col("zip_code")
    return zip_code.isNotNull() & zip_code.rlike(ALL_BLANK)


def invalid_area() -> Column:
    """Physical store (state not exactly ``Online``; NULL counts as physical) with area <= 0."""
    return F.coalesce(~F.col("state").eqNullSafe("Online") & (F.col("square_meters") <= 0), F.lit(False))


def opens_after(as_of: dt.date | str | Column | None = None) -> Column:
    """Opening date strictly after ``as_of`` (default: today); NULL dates do not qualify."""
    return F.coalesce(F.col("open_date") > _as_of(as_of), F.lit(False))


def nonpositive_rate() -> Column:
    return F.coalesce(F.col("exchange") <= 0, F.lit(False))


def stores_missing_fields(stores: DataFrame) -> DataFrame:
    """Store rows missing a floor area or an opening date, with a flag for each."""
    return stores.where(missing_area() | missing_open_date()).select(
        *_cols(stores), missing_area().alias("missing_area"), missing_open_date().alias("missing_open_date")
    )


def nonpositive_prices(products: DataFrame) -> DataFrame:
    """Products whose unit cost or unit price is at most 0 (NULL alone does not qualify)."""
    return products.where(nonpositive_price())


def non_numeric_zips(customers: DataFrame) -> DataFrame:
    """Customers whose zip is present but not all digits (blank zips qualify), with country."""
    return customers.where(non_numeric_zip()).select("customer_key", "zip_code", "country")


def zip_missing_and_blank(customers: DataFrame) -> DataFrame:
    """One row: NULL zips and zips made only of white space, counted separately."""
    return customers.agg(
        F.count_if(missing_zip()).cast("long").alias("missing_zips"),
        F.count_if(blank_zip()).cast("long").alias("blank_zips"),
    )


def invalid_store_area(stores: DataFrame) -> DataFrame:
    """Physical stores (state not exactly ``Online``; NULL counts as physical) with area <= 0."""
    return stores.where(invalid_area())


def future_store_openings(stores: DataFrame, as_of: dt.date | str | Column | None = None) -> DataFrame:
    """Stores opening strictly after ``as_of`` (default: today)."""
    return stores.where(opens_after(as_of))


def nonpositive_rates(rates: DataFrame) -> DataFrame:
    """Exchange-rate rows with a rate at most 0."""
    return rates.where(nonpositive_rate())


def check_counts(
    df: DataFrame,
    row_checks: Mapping[str, Column] | None = None,
    key: Sequence[str] | None = None,
    key_checks: Sequence[str] = (),
    whole_row_check: str | None = None,
) -> DataFrame:
    """Violation counts of several audits of one table as rows ``(check_name, violations)``.

    Row-level predicates are counted in one aggregation. ``key_checks`` may name
    ``duplicate_keys`` (rows repeating an earlier key) and ``duplicate_key_rows`` (every row
    of a repeated key), both from one grouping by ``key``; ``whole_row_check`` names the
    count of rows repeating an earlier whole row. Groupings aggregate partially on every
    task, so hot keys are combined before the shuffle. NULLs compare equal throughout.
    """
    parts = []
    if row_checks:
        counts = df.agg(*[F.count_if(pred).cast("long").alias(name) for name, pred in row_checks.items()])
        parts.append(_stack_counts(counts, list(row_checks)))
    if key and key_checks:
        per_key = df.groupBy(*key).agg(F.count("*").alias("n"))
        aggs = {
            "duplicate_keys": F.coalesce(F.sum(F.col("n") - 1), F.lit(0)),
            "duplicate_key_rows": F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)),
        }
        counts = per_key.agg(*[aggs[name].cast("long").alias(name) for name in key_checks])
        parts.append(_stack_counts(counts, list(key_checks)))
    if whole_row_check:
        counts = duplicate_count(df).select(F.col("duplicate_rows").alias(whole_row_check))
        parts.append(_stack_counts(counts, [whole_row_check]))
    return _union(parts)


def _stack_counts(counts: DataFrame, names: Sequence[str]) -> DataFrame:
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("violations")) for n in names]))
    return counts.select(pairs.alias("x")).select("x.check_name", "x.violations")


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, columns and column names (in file order, joined by ',') of each table as read."""
    parts = [
        df.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.col("row_count").cast("long"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
            F.lit(",".join(df.columns)).alias("column_names"),
        )
        for name, df in tables.items()
    ]
    return _union(parts)


def preview(df: DataFrame, n: int = 5, order_by: Iterable[str] | None = None) -> DataFrame:
    """The first ``n`` rows in the given column order, then every other column, ascending,
    NULL first (a distributed top-n, not a sort of the whole table)."""
    first = list(order_by or [])
    order = first + [c for c in df.columns if c not in first]
    return df.orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in order]).limit(n)
