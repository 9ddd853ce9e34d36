"""Shared inputs of the jobs: cleaned tables and the enriched lines of one folder.

A folder holds either raw tables (``order_lines.parquet`` and the others), which are cleaned
on the fly, or stored typed tables (``sales``, ``products`` and so on, as the load and
refresh jobs write them), which are read as they are.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import CLEANERS
from tillroll.operators.enrich import sales_enriched
from tillroll.schemas import CUSTOMERS, EXCHANGE_RATES, ORDER_LINES, PRODUCTS, STORED_NAMES, STORES
from tillroll.sources.files import exists
from tillroll.sources.store import read_table, table_location
from tillroll.sources.tables import read_raw_table, table_path


@dataclass
class RetailTables:
    """Lazily read and cleaned retail tables of ``source_dir``.

    Nothing is read until a table is used; each cleaned table is a lazy DataFrame, so a job
    only scans the tables and columns its plan needs. A folder of stored typed tables is
    read without cleaning, so reports over the warehouse skip the parsing work.
    """

    spark: SparkSession
    source_dir: str

    def __post_init__(self) -> None:
        raw_sales = exists(self.spark, table_path(self.source_dir, ORDER_LINES))
        stored_sales = exists(self.spark, table_location(self.source_dir, STORED_NAMES[ORDER_LINES]))
        self.stored = stored_sales and not raw_sales

    def raw(self, name: str) -> DataFrame:
        if self.stored:
            raise ValueError(f"{self.source_dir} holds stored typed tables, not raw ones")
        return read_raw_table(self.spark, self.source_dir, name)

    def clean(self, name: str) -> DataFrame:
        if self.stored:
            return read_table(self.spark, self.source_dir, STORED_NAMES[name])
        return CLEANERS[name](self.raw(name))

    @cached_property
    def sales(self) -> DataFrame:
        return self.clean(ORDER_LINES)

    @cached_property
    def products(self) -> DataFrame:
        return self.clean(PRODUCTS)

    @cached_property
    def customers(self) -> DataFrame:
        return self.clean(CUSTOMERS)

    @cached_property
    def stores(self) -> DataFrame:
        return self.clean(STORES)

    @cached_property
    def rates(self) -> DataFrame:
        return self.clean(EXCHANGE_RATES)

    @cached_property
    def enriched(self) -> DataFrame:
        return sales_enriched(self.sales, self.products, self.stores)
