"""Headered CSV sources with the source files' own column titles.

Every field is read as text (no type inference, so zip code ``00123`` keeps its zero), each
file is bound by its own titles, so files may differ in column order, and only then are values
cast to the declared types by the cleaners. Doubled quotes inside a quoted field are an escaped
quote, and surrounding spaces are kept.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import DATE_FORMATS
from tillroll.functions.missing import MISSING_MARKERS, marker_sql, null_missing_markers, quote_name
from tillroll.operators.cleaning import clean_customers, clean_order_lines
from tillroll.schemas import CUSTOMERS, ORDER_LINES, RAW_SCHEMAS

CSV_OPTIONS: dict[str, str] = {
    "header": "true",
    "inferSchema": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def _options(encoding: str, line_breaks: bool) -> dict[str, str]:
    return {**CSV_OPTIONS, "encoding": encoding, "multiLine": str(line_breaks).lower()}


def _first_line(rows: Iterator[Row]) -> Iterator[tuple[str, str]]:
    """The file and first line of a stretch of text, if it begins a file."""
    for row in rows:
        if row.begin == 0:
            yield row.file, row.line
        return


def _first_lines(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files under ``path`` by their first line (as hexadecimal digits), read in one job however many
    files there are. No stretch of text is read further than its first lines."""
    apart = spark.newSession()
    # so that no two stretches share a task, which would have to read the first to its end
    apart.conf.set("spark.sql.files.openCostInBytes", apart.conf.get("spark.sql.files.maxPartitionBytes"))
    lines = apart.read.text(path).where("trim(value) <> ''").select(
        F.input_file_name().alias("file"), F.col("_metadata.file_block_start").alias("begin"), F.hex(F.col("value").cast("binary")).alias("line")
    )
    groups = defaultdict(list)
    for file, line in sorted(lines.rdd.mapPartitions(_first_line).collect()):
        groups[line].append(unquote(file))
    return groups


def _files_by_titles(spark: SparkSession, path: str, encoding: str) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path``, grouped by their header line; files without one are left out."""
    groups = defaultdict(list)
    for files in _first_lines(spark, path).values():
        groups[tuple(spark.read.options(**_options(encoding, False)).csv(files[0]).columns)] += files
    return dict(groups)


def read_csv(
    spark: SparkSession,
    path: str,
    na_values: Iterable[str] = MISSING_MARKERS,
    encoding: str = "UTF-8",
    keep: Mapping[str, Iterable[str]] | None = None,
    line_breaks: bool = False,
) -> DataFrame:
    """A headered CSV file or folder as text columns, with missing markers as NULL.

    ``keep`` names markers that are real values in a column (for example ``NA`` as a state
    code). Header titles are kept as written; files of a folder are matched by title, and a file
    that lacks a title of another one is refused. ``line_breaks`` allows line breaks inside
    quoted fields; Spark then reads each file in one task, so large inputs should be many files.
    """
    groups = _files_by_titles(spark, path, encoding)
    if not groups:
        raise ValueError(f"no header line in {path}")
    every = next(iter(groups))
    for titles, files in groups.items():
        if sorted(titles) != sorted(every):
            raise ValueError(f"{files[0]} has other titles than {groups[every][0]}: {sorted(set(titles) ^ set(every))}")
    parts = [spark.read.options(**_options(encoding, line_breaks)).csv(files) for files in groups.values()]
    return null_missing_markers(reduce(DataFrame.unionByName, parts), na_values, dict(keep or {}))


def _bare(title: str) -> str:
    return title.replace("\ufeff", "").replace(" ", "").replace("_", "").lower()


def _bound(titles: Sequence[str], name: str, file: str) -> list[str]:
    """The column of table ``name`` for each title, whatever its case, spaces and underscores.
    Further titles become lower-case names with underscores."""
    known = {_bare(f.name): f.name for f in RAW_SCHEMAS[name].fields}
    columns = [known.get(_bare(t), t.strip().lower().replace(" ", "_")) for t in titles]
    missing = sorted(set(known.values()) - set(columns))
    repeated = sorted({c for c in columns if columns.count(c) > 1})
    if missing or repeated:
        raise ValueError(f"{file} for table {name}: missing columns {missing}, repeated columns {repeated}")
    return columns


def read_raw_csv(spark: SparkSession, path: str, name: str, encoding: str = "UTF-8", line_breaks: bool = False) -> DataFrame:
    """Raw table ``name`` from a CSV file or folder, in the declared columns and types.

    Text columns keep their missing markers for the cleaners. In other columns markers become
    NULL, and any other text that is not a number fails the read. Further columns follow, NULL
    for files without them. ``line_breaks`` is as for :func:`read_csv`.
    """
    parts = []
    for titles, files in _files_by_titles(spark, path, encoding).items():
        columns = _bound(titles, name, files[0])
        parts.append(spark.read.options(**_options(encoding, line_breaks)).csv(files).toDF(*columns))
    if not parts:
        raise ValueError(f"no header line in {path}")
    text = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    declared = {f.name: f.dataType.simpleString() for f in RAW_SCHEMAS[name].fields}
    typed = [
        quote_name(c) if kind == "string" else f"CAST({marker_sql(quote_name(c))} AS {kind}) AS {quote_name(c)}"
        for c, kind in declared.items()
    ]
    return text.selectExpr(*typed, *[quote_name(c) for c in text.columns if c not in declared])


def read_sales_csv(
    spark: SparkSession, path: str, encoding: str = "UTF-8", line_breaks: bool = False, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """The typed sales table from a sales CSV with the source's column titles."""
    return clean_order_lines(read_raw_csv(spark, path, ORDER_LINES, encoding, line_breaks), date_formats=date_formats)


def read_customers_csv(
    spark: SparkSession,
    path: str,
    encoding: str = "ISO-8859-1",
    line_breaks: bool = False,
    date_formats: Sequence[str] = DATE_FORMATS,
    keep: Mapping[str, Iterable[str]] | None = None,
) -> DataFrame:
    """Typed customers from a Latin-1 customer CSV; ``keep`` is as for :func:`read_csv`."""
    return clean_customers(read_raw_csv(spark, path, CUSTOMERS, encoding, line_breaks), date_formats=date_formats, keep=keep)
