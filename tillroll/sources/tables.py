"""Reading the raw retail tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.functions.missing import quote_name
from tillroll.sources.files import status
from tillroll.schemas import RAW_SCHEMAS

# File schemas already read in this process, by (path, (modification time, size)).
_schemas: dict[tuple, StructType] = {}


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``source_dir`` (one Parquet file or folder per table)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_parquet_table(spark: SparkSession, path: str) -> DataFrame:
    """``spark.read.parquet(path)``, reusing the schema read earlier for the same unchanged path.

    The first read infers the schema from the Parquet footers; later reads in the same
    process pass it, which skips the footer reads while planning.
    """
    facts = status(spark, path)
    key = (path, facts) if facts is not None else None
    schema = _schemas.get(key) if key is not None else None
    if schema is not None:
        return spark.read.schema(schema).parquet(path)
    df = spark.read.parquet(path)
    if key is not None:
        _schemas[key] = df.schema
    return df


def read_raw_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table as stored, binding columns by name.

    The declared columns come first in their declared order, cast to their declared types;
    any further columns of the file pass through after them. Nothing is inferred beyond the
    file's own schema.
    """
    df = read_parquet_table(spark, table_path(source_dir, name))
    schema = RAW_SCHEMAS[name]
    declared = [f.name for f in schema.fields]
    missing = [c for c in declared if c not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}")
    cols = [f"CAST({quote_name(f.name)} AS {f.dataType.simpleString()}) AS {quote_name(f.name)}" for f in schema.fields]
    extras = [quote_name(c) for c in df.columns if c not in declared]
    return df.selectExpr(*cols, *extras)
