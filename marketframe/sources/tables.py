"""Declared-schema readers for the landed tables.

Every reader binds columns by name to a declared ``StructType`` (case
insensitive, like Spark's default resolution), so a file whose writer
inferred other types is cast, never silently re-typed, and a missing optional
column reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe import schemas


def table_path(source: str, name: str) -> str:
    """Location of table ``name`` inside a source folder."""
    return f"{source.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by case-insensitive name.

    Columns missing from ``df`` become typed NULLs; others are cast, and a value
    that the type cannot hold stops the job instead of reading as NULL.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[src].dataType == field.dataType:
            cols.append(F.col(f"`{src}`").alias(field.name))
        else:
            cols.append(F.col(f"`{src}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table and conform it to ``schema``."""
    return conform(spark.read.parquet(path), schema)


class MissingColumns(RuntimeError):
    """A landed table lacks required columns."""


def landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Path, length and time of every data file of a table, none of which is opened."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            .select("path", "length", "modificationTime"))


def read_price_feed(spark: SparkSession, path: str, files: list[str] | None = None) -> DataFrame:
    """The landed feed, or some of its files, with the declared schema.

    Required columns are checked against the file's own columns (ignoring
    case) before conforming, which would otherwise fill them with NULLs.
    """
    reader = spark.read
    if files and not files[0].endswith(path.rstrip("/").rsplit("/", 1)[-1]):  # a folder, maybe with partition columns
        reader = reader.option("basePath", path)
    raw = reader.parquet(*(files or [path]))
    present = {c.lower() for c in raw.columns}
    missing = sorted(c for c in schemas.FEED_REQUIRED if c.lower() not in present)
    if missing:
        raise MissingColumns(f"price_feed lacks required columns: {', '.join(missing)}")
    return conform(raw, schemas.FEED)


def read_instruments(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.INSTRUMENTS)


def read_fetch_errors(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.FETCH_ERRORS)


def read_load_audit(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.LOAD_AUDIT)


def load_source(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one of the landed tables of a source folder by name."""
    if name == "price_feed":
        return read_price_feed(spark, table_path(source, name))
    readers = {
        "instruments": schemas.INSTRUMENTS,
        "fetch_errors": schemas.FETCH_ERRORS,
        "load_audit": schemas.LOAD_AUDIT,
    }
    return read_table(spark, table_path(source, name), readers[name])
