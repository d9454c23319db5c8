"""Bar and feature exports: the hand-off files between pipeline stages.

Exports are written in parallel by Spark (never coalesced to one file) and
read back with a declared schema.  CSV is the exchange format; Parquet keeps
types exactly and is the default hand-off inside one refresh.  CSV keeps
leading and trailing spaces (Spark trims them on write by default) and writes
NULL as an empty field.
"""

from __future__ import annotations

import os
import re
from itertools import groupby
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe import schemas
from marketframe.operators.quality import InputError, missing_columns

CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "encoding": "UTF-8",
    "escape": '"',
    # a quoted value may hold line breaks, so a file is read by one task
    "multiLine": "true",
}


def ticker_folder_key(ticker="ticker"):
    """Folder name of a ticker: '.' shown as '_' (the ticker value is kept)."""
    return F.translate(F.col(ticker), ".", "_")


def write_bars_by_ticker(bars: DataFrame, path: str, fmt: str = "csv",
                         mode: str = "errorifexists", clustered: bool = False) -> None:
    """One folder per ticker, ``ticker_key=<ticker with '.' as '_'>``.

    Rows are clustered by the folder key first so each task writes few
    folders (skipped when ``clustered``: the input already holds each
    ticker in one partition, as a sorted export does); within a folder rows
    are in date order.

    New CSV folders on a local or mounted file system are written by
    ``_write_local_folders``, as Spark's writer is slow at many of them there.
    """
    keyed = bars.withColumn("ticker_key", ticker_folder_key())
    if not clustered:
        keyed = keyed.repartition("ticker_key")
    out = keyed.sortWithinPartitions("ticker_key", "date")
    folder = local_path(bars.sparkSession, path) if fmt == "csv" and mode == "errorifexists" else None
    if folder:
        _write_local_folders(out, folder, "ticker_key")
        return
    writer = out.write.mode(mode).partitionBy("ticker_key")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.parquet(path)


def local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as the machine's own file system knows it; None if it is on another one."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = target.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(target).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


#: How Spark names the folder of NULL, and the characters that it escapes in folder names.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
ESCAPED = r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]"""


def _write_local_folders(rows: DataFrame, root: str, key: str) -> None:
    """Write ``rows``, sorted by ``key`` within partitions, as Spark's CSV writer would with ``partitionBy(key)``.

    Without its native library, Hadoop starts a ``chmod`` process for every folder and
    file that it makes on a local file system.  With a folder per key that takes far
    longer than the rows do, so here the tasks make the folders and files themselves.
    Spark still formats the lines.  ``_SUCCESS`` appears once all files are complete.
    """
    spark = rows.sparkSession
    columns = [c for c in rows.columns if c != key]
    header = spark.range(1).select(F.to_csv(F.struct(*[F.lit(c).alias(c) for c in columns]), CSV_OPTIONS)).first()[0]

    def write(batches):
        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}.csv"
        lines = (line for batch in batches for line in zip(*(column.to_pylist() for column in batch.columns)))
        for value, group in groupby(lines, itemgetter(0)):
            value = NULL_FOLDER if value is None else re.sub(ESCAPED, lambda c: f"%{ord(c[0]):02X}", value)
            folder = f"{root}/{key}={value}"
            os.makedirs(folder, exist_ok=True)
            # readers skip hidden files, so a stopped attempt leaves nothing that they see
            unfinished = f"{folder}/.{name}.{task.taskAttemptId()}"
            with open(unfinished, "wb") as file:
                file.write(f"{header}\n".encode())
                file.writelines(line + b"\n" for _, line in group)
            os.replace(unfinished, f"{folder}/{name}")
        yield from ()

    os.makedirs(root)
    # an empty key shares the folder of NULL
    value = F.nullif(F.col(key), F.lit("")).alias(key)
    line = F.to_csv(F.struct(*columns), CSV_OPTIONS).cast("binary").alias("line")
    rows.select(value, line).mapInArrow(write, "done boolean").collect()
    open(f"{root}/_SUCCESS", "x").close()


#: Rows in a CSV file at most, as one task reads a whole file.
CSV_FILE_ROWS = 1_000_000


def write_sorted(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                 keys=("ticker", "date")) -> None:
    """Write a combined export globally sorted by ``keys``: range-partitioned
    so part files follow each other in key order, each sorted within.

    The sort samples its input first, which derives it twice.  Bars and features
    derived with ``by_range`` are in ranges already, and are derived once."""
    out = df.orderBy(*keys)
    if fmt == "csv":
        out.write.mode(mode).options(**CSV_OPTIONS, maxRecordsPerFile=CSV_FILE_ROWS).csv(path)
    else:
        out.write.mode(mode).parquet(path)


def read_export(spark: SparkSession, path: str, schema: T.StructType, required,
                fmt: str = "parquet", what: str = "export") -> DataFrame:
    """Read an export with a declared schema after checking its columns.

    CSV binds columns by position, so the header is read first and the read
    schema is built from it: optional columns may be absent and come back as
    NULL; required ones must be present.
    """
    if fmt == "csv":
        header = spark.read.options(**CSV_OPTIONS).csv(path).columns
        missing = missing_columns(header, required)
        if missing:
            raise InputError(f"{what} lacks required columns: {', '.join(missing)}")
        by_name = {f.name.lower(): f for f in schema.fields}
        read_schema = T.StructType([
            T.StructField(c, by_name[c.lower()].dataType if c.lower() in by_name
                          else T.StringType(), True) for c in header])
        df = (spark.read.options(**CSV_OPTIONS).option("mode", "FAILFAST")
              .schema(read_schema).csv(path))
    else:
        df = spark.read.parquet(path)
        missing = missing_columns(df.columns, required)
        if missing:
            raise InputError(f"{what} lacks required columns: {', '.join(missing)}")
    present = {c.lower(): c for c in df.columns}
    return df.select(*[
        (F.col(f"`{present[f.name.lower()]}`").cast(f.dataType) if f.name.lower() in present
         else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields])


def read_bars_csv(spark: SparkSession, path: str) -> DataFrame:
    """The combined bar export (a file or a folder of part files), date
    parsed; a missing path or required column stops the stage."""
    return read_export(spark, path, schemas.BARS, schemas.BARS_REQUIRED, "csv", "bars")


def read_features_csv(spark: SparkSession, path: str) -> DataFrame:
    """The features export; empty fields read as NULL."""
    return read_export(spark, path, schemas.FEATURES, schemas.FEATURES_REQUIRED, "csv",
                       "features")


def write_bars_csv(bars: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """The combined bar export, sorted by ticker and date."""
    write_sorted(bars.select(*schemas.names(schemas.BARS)), path, "csv", mode)


def write_features_csv(features: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """The features export: the 27 feature columns, sorted by ticker and date."""
    write_sorted(features.select(*schemas.names(schemas.FEATURES)), path, "csv", mode)
