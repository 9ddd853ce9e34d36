"""Join helpers for the star schema.

A dimension (products, stores, rates) is broadcast while its measured size in bytes is under a
limit, so that sales lines are not shuffled to meet it. Stores grow with the business and can
pass the limit. Then only the rows of the busiest keys are broadcast, which keeps the web shop's
lines where they are, and the other lines meet the dimension in a shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.files import status

# Largest dimension (in bytes) that is broadcast; settable per session under this key.
BROADCAST_BYTES_KEY = "spark.tillroll.broadcastMaxBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
# A key with more than this share of all lines is busy; there are fewer than its inverse of them.
BUSY_SHARE = 0.005

# Sizes measured in this process, by plan and by the state of the files it reads.
_sizes: dict[tuple, int] = {}


def broadcast_limit(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(BROADCAST_BYTES_KEY, None)
    return int(value) if value else DEFAULT_BROADCAST_BYTES


def size_in_bytes(df: DataFrame) -> int:
    """About how much memory the rows of ``df`` take: their text lengths and 16 bytes a column."""
    files = tuple((f, status(df.sparkSession, f)) for f in sorted(df.inputFiles()))
    key = (id(df.sparkSession), df.semanticHash(), files)
    if key not in _sizes:
        texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in df.dtypes if kind == "string"]
        _sizes[key] = int(df.agg(F.coalesce(F.sum(reduce(add, texts, F.lit(16 * len(df.columns)))), F.lit(0))).first()[0])
    return _sizes[key]


def sized_broadcast(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """``broadcast(df)`` if ``df`` takes at most ``max_bytes``, else ``df`` unchanged."""
    return F.broadcast(df) if size_in_bytes(df) <= (broadcast_limit(df) if max_bytes is None else max_bytes) else df


def join_dimension(lines: DataFrame, dimension: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``lines`` joined to ``dimension`` by ``key`` (``inner`` or ``left``), busy keys never shuffled.

    A stream's keys cannot be counted ahead, so its lines meet a large dimension in a plain join;
    each batch is small."""
    if size_in_bytes(dimension) <= broadcast_limit(dimension):
        return lines.join(F.broadcast(dimension), key, how)
    if lines.isStreaming:
        return lines.join(dimension, key, how)
    counts = lines.where(F.col(key).isNotNull()).groupBy(key).count()
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    busy = F.col(key).isin([r[key] for r in counts.where(F.col("count") > BUSY_SHARE * total).collect()])
    near = lines.where(busy).join(F.broadcast(dimension.where(busy)), key, how)
    return near.unionByName(lines.where(~F.coalesce(busy, F.lit(False))).join(dimension, key, how))


def unknown_keys(lines: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """The distinct values of ``key`` in ``lines`` that ``dimension`` lacks, NULL left out.

    They are few even where the dimension is large, so lines can be told apart by them without
    being shuffled."""
    return lines.where(F.col(key).isNotNull()).select(key).distinct().join(dimension.select(key), key, "left_anti")
