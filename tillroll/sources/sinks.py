"""Sinks: clustered Parquet layouts and relational databases over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.store import table_location

# Keys that point lookups on the sales table use; Parquet bloom filters are written for them.
LOOKUP_KEYS = ("store_key", "product_key", "customer_key")


# Rows per file, about 128 MB of sales lines.
ROWS_PER_FILE = 5_000_000


def _file_count(df: DataFrame) -> int:
    return 1 + df.count() // ROWS_PER_FILE


def write_clustered_sales(sales: DataFrame, target_dir: str, name: str = "sales") -> str:
    """Store sales in folders by order year, each file sorted by date, store, product, customer.

    Range partitioning on (year, date, store) samples the data, so files come out of even
    size even when one year or store holds most lines; lines without a date go to their own
    folder. Bloom filters on the lookup keys let readers skip row groups on point lookups.
    """
    path = table_location(target_dir, name)
    order = ["order_date", "store_key", "product_key", "customer_key"]
    laid_out = (
        sales.withColumn("order_year", F.year("order_date"))
        .repartitionByRange(_file_count(sales), "order_year", *order)
        .sortWithinPartitions("order_year", *order)
    )
    writer = laid_out.write.mode("overwrite").partitionBy("order_year")
    for key in LOOKUP_KEYS:
        writer = writer.option(f"parquet.bloom.filter.enabled#{key}", "true")
    writer.parquet(path)
    return path


def write_clustered_rates(rates: DataFrame, target_dir: str, name: str = "exchange_rates") -> str:
    """Store rates sorted by date and currency (range-partitioned, so files hold date ranges)."""
    path = table_location(target_dir, name)
    rates.repartitionByRange(_file_count(rates), "date", "currency").sortWithinPartitions("date", "currency").write.mode(
        "overwrite"
    ).parquet(path)
    return path


def write_jdbc(
    tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str] | None = None,
    num_partitions: int | None = None,
) -> dict[str, int]:
    """Replace each table in a relational database (drop or truncate, then insert in parallel).

    ``tables`` maps target table names to DataFrames. Each executor task inserts its own
    partition in batches, so the load is not funnelled through the driver; ``num_partitions``
    caps the concurrent connections. ``truncate="true"`` in ``properties`` empties existing
    tables instead of dropping them, keeping their definitions. Returns the rows written per
    table (the cleaned table's row count).
    """
    props = dict(properties or {})
    truncate = props.pop("truncate", "false")
    counts = {}
    for name, df in tables.items():
        out = df.coalesce(num_partitions) if num_partitions else df
        out.write.mode("overwrite").option("truncate", truncate).jdbc(url, name, properties=dict(props))
        counts[name] = df.count()
    return counts
