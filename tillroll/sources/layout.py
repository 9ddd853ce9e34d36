"""A sales layout that serves lookups by any of several columns.

Files sorted by one column are skipped only by lookups on that column. Here every column is cut into
equally filled steps, and the bits of a line's steps are interleaved to its place on a curve
through all of them. Lines that are near on the curve are near in every column, so each file covers
a small range of each, and a lookup by date, store, product or customer skips most files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.sinks import LOOKUP_KEYS, ROWS_PER_FILE

LOOKUP_COLUMNS = ("order_date", *LOOKUP_KEYS)
# Bits per column: 32 steps of each of four columns tell a million files apart.
BITS = 5


def _number(column: str) -> Column:
    """Dates count in days, keys as they are."""
    return F.col(column).cast("long") if column != "order_date" else F.unix_date(F.col(column)).cast("long")


def curve_place(rows: DataFrame, columns: Sequence[str], bits: int = BITS) -> Column:
    """Place of a row on the curve through ``columns``. NULLs come first, like the smallest value."""
    shares = [k / 2**bits for k in range(1, 2**bits)]
    ends = rows.agg(*[F.percentile_approx(_number(c), shares, 10_000).alias(c) for c in columns]).first()
    place = F.lit(0).cast("long")
    for i, c in enumerate(columns):
        # spreads the bits of each step over their places on the curve
        spread = [sum((step >> bit & 1) << bit * len(columns) + len(columns) - 1 - i for bit in range(bits)) for step in range(2**bits)]
        place += _step(F.coalesce(_number(c), F.lit(-(2**63))), ends[c], spread) if ends[c] else F.lit(0)
    return place


def _step(value: Column, ends: Sequence[int], results: Sequence[int]) -> Column:
    """The one of ``results`` for the step that ``value`` falls into. ``ends`` are the largest values of all
    steps but the last; there is one less than a power of two.

    The ends are laid out as a search tree, node ``n`` above ``2n`` and ``2n + 1``. Walking down takes one
    lookup a level, which stays short enough for the JVM to compile; conditions on every end do not."""
    tree = [0] * len(results)

    def fill(node: int, low: int, high: int) -> None:
        if low < high:
            tree[node] = ends[(low + high) // 2]
            fill(2 * node, low, (low + high) // 2)
            fill(2 * node + 1, (low + high) // 2 + 1, high)

    fill(1, 0, len(ends))
    node = F.lit(1)
    for _ in range(len(results).bit_length() - 1):
        node = node * 2 + (value > F.get(F.lit(tree).cast("array<bigint>"), node)).cast("int")
    return F.get(F.lit(list(results)).cast("array<bigint>"), node - len(results))


def _between(values: Sequence[int] | None, low: Column, high: Column) -> Column:
    """How many of a few ``values`` lie between ``low`` and ``high``; none if those are NULL."""
    return F.size(F.filter(F.lit(list(values or [])).cast("array<bigint>"), lambda v: v.between(low, high)))


def write_lookup_layout(sales: DataFrame, path: str, columns: Sequence[str] = LOOKUP_COLUMNS, rows_per_file: int = ROWS_PER_FILE) -> str:
    """Store ``sales`` at ``path`` along the curve, in files of about ``rows_per_file`` lines.

    A key that holds a large share of the lines fills many files, which then differ in the other
    columns. Each file is sorted by ``columns``, so its row groups can be skipped too.
    """
    files = 1 + sales.count() // rows_per_file
    placed = sales.withColumn("_place", curve_place(sales, columns))
    placed.repartitionByRange(files, "_place", *columns).sortWithinPartitions(*columns).drop("_place").write.mode("overwrite").parquet(path)
    return path


def files_per_lookup(stored: DataFrame, columns: Sequence[str] = LOOKUP_COLUMNS, lookups: int = 100) -> DataFrame:
    """``column_name, files, files_read``: of how many files a lookup by each column has to read how
    many on average, judged by the smallest and largest value of each file.

    Lookups are spread evenly over the lines, so a value is looked up as often as it occurs.
    """
    ranges = [F.min(_number(c)).alias(f"{c}_low") for c in columns] + [F.max(_number(c)).alias(f"{c}_high") for c in columns]
    files = stored.groupBy(F.input_file_name().alias("file")).agg(*ranges)
    shares = [(k + 0.5) / lookups for k in range(lookups)]
    wanted = stored.agg(*[F.percentile_approx(_number(c), shares, 10_000).alias(c) for c in columns]).first()

    hits = {c: _between(wanted[c], F.col(f"{c}_low"), F.col(f"{c}_high")) for c in columns}
    per_column = F.array(*[F.struct(F.lit(c).alias("column_name"), found.alias("hits")) for c, found in hits.items()])
    return files.select(F.inline(per_column)).groupBy("column_name").agg(
        F.count("*").alias("files"), F.round(F.sum("hits") / lookups, 2).alias("files_read")
    )
