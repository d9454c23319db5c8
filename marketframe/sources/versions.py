"""Stored tables whose parts are replaced as a whole.

A part's new content goes to a folder of its own.  Then one appended log row says
that this folder is the current one, for all parts of a change at once::

    <path>/data/<change>/...   what a change wrote
    <path>/current/            (part, version, folder): the highest version of a part counts

Readers thus see a change whole or not at all, and a job that stopped in the middle
leaves the table as it was.  Nothing stored is deleted: ``superseded_files`` lists what
is no longer in use, for whoever cleans up.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CURRENT = "part string, version bigint, folder string"


def read_log(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table that is only appended to, or an empty one before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def new_folder(path: str) -> str:
    """An unused folder for the content of one change."""
    return f"{path.rstrip('/')}/data/{uuid.uuid4().hex}"


def commit(spark: SparkSession, path: str, folders: dict[str, str]) -> None:
    """Make the given folders the current ones of their parts, all at once."""
    log = f"{path.rstrip('/')}/current"
    version = (read_log(spark, log, CURRENT).agg(F.max("version")).first()[0] or 0) + 1
    spark.createDataFrame([(part, version, folder) for part, folder in folders.items()], CURRENT).coalesce(1).write.mode(
        "append").parquet(log)


def current(spark: SparkSession, path: str) -> dict[str, str]:
    """The current folder of every part.  Parts must be few, such as months."""
    rows = read_log(spark, f"{path.rstrip('/')}/current", CURRENT).groupBy("part").agg(F.max_by("folder", "version"))
    return dict(map(tuple, rows.collect()))


def superseded_files(spark: SparkSession, path: str) -> DataFrame:
    """Files below ``path`` that belong to no current part, with their length and time."""
    kept = spark.createDataFrame([(folder,) for folder in current(spark, path).values()], "folder string")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{path.rstrip('/')}/data")
             .select("path", "length", "modificationTime"))
    # paths come back with their file system's scheme
    return files.join(kept, F.contains("path", F.concat("folder", F.lit("/"))), "left_anti")
