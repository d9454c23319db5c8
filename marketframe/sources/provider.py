"""Landing provider history: the extraction run that produces ``price_feed``.

A provider is a plain function ``provider(ticker, company_name, start, end)``
returning a pandas DataFrame of daily history indexed or keyed by a
timezone-aware ``Date`` with ``Open, High, Low, Close, Volume`` and optionally
``Dividends`` and ``Stock Splits`` (the layout common quote libraries return).
It must be importable on the executors.

The universe is spread over tasks and each task calls the provider for its
tickers (the only Python that runs per row: a fetch is I/O).  An empty or
failing ticker is recorded, and the rest continue.  Landed rows and failures
are written as one run stamped ``extracted_at``, so later stages read stored
tables and a lost executor never repeats a committed run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe import schemas
from marketframe.operators.bars import combine_bars, normalize_columns
from marketframe.sources import versions
from marketframe.sources.exports import CSV_OPTIONS
from marketframe.sources.tables import conform

_OUT = ("kind string, ticker string, company_name string, Date string, Open double, "
        "High double, Low double, Close double, Volume double, Dividends double, "
        "Stock_Splits double, error_kind string, message string")
_PRICE_COLUMNS = ("Open", "High", "Low", "Close", "Volume", "Dividends", "Stock_Splits")
#: Columns of rare events; a provider that leaves them out reports none.
_EVENTS = ("Dividends", "Stock_Splits")


class NoBars(LookupError):
    """The provider answered without any bar."""


class MissingPrices(ValueError):
    """The provider answered without a price or volume column."""


def _bar_time(ts) -> str:
    """Provider bar time as landed text: ``YYYY-MM-DD HH:MM:SS+HH:MM``."""
    text = pd.Timestamp(ts).isoformat(sep=" ")
    return text if len(text) > 19 else text + "+00:00"


def _typed(frame: pd.DataFrame) -> pd.DataFrame:
    """Columns in output order with one dtype each (strings as objects with
    None for missing, numbers as float64)."""
    out = {}
    for spec in _OUT.split(", "):
        name, kind = spec.split()
        col = frame[name] if name in frame else pd.Series([None] * len(frame))
        if kind == "double":
            out[name] = pd.to_numeric(col, errors="coerce").astype("float64")
        else:
            out[name] = col.astype(object).where(col.notna(), None)
    return pd.DataFrame(out)


def _fetch(provider: Callable, start: str, end: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            frames = []
            for ticker, name in zip(part["ticker"], part["company_name"]):
                try:
                    hist = provider(ticker, name, start, end)
                    if hist is None or len(hist) == 0:
                        raise NoBars(f"the provider has no bars for {ticker}")
                    hist = hist.rename(columns={"Stock Splits": "Stock_Splits"})
                    missing = [c for c in _PRICE_COLUMNS if c not in hist and c not in _EVENTS]
                    if missing:
                        raise MissingPrices(f"{ticker} came without {', '.join(missing)}")
                except Exception as exc:
                    kind = "EMPTY" if isinstance(exc, NoBars) else type(exc).__name__
                    frames.append(pd.DataFrame([{"kind": "error", "ticker": ticker,
                                                 "company_name": name, "error_kind": kind,
                                                 "message": str(exc)}]))
                    continue
                h = hist.reset_index() if "Date" not in hist.columns else hist.copy()
                out = pd.DataFrame({"kind": "bar", "ticker": ticker, "company_name": name,
                                    "Date": [_bar_time(t) for t in h["Date"]]})
                for c in _PRICE_COLUMNS:
                    out[c] = pd.to_numeric(h[c], errors="coerce") if c in h else 0.0
                frames.append(out)
            if frames:
                yield _typed(pd.concat(frames, ignore_index=True))
    return run


def _landed(spark: SparkSession, landing: str, run: dt.datetime) -> DataFrame:
    """The landed bars of one extraction run."""
    return versions.read_log(spark, landing, schemas.FEED).where(
        F.col("extracted_at") == F.lit(run.isoformat(sep=" ")).cast("timestamp_ntz"))


def failures_table(spark: SparkSession, errors: str) -> DataFrame:
    """The failures that still stand, of all runs landed here."""
    folders = versions.current(spark, errors).values()
    return spark.read.schema(schemas.FETCH_ERRORS).parquet(*folders) if folders else spark.createDataFrame([], schemas.FETCH_ERRORS)


def run_failures(spark: SparkSession, run: dt.datetime, errors: str) -> DataFrame:
    """The failures of one run that still stand."""
    folder = versions.current(spark, errors).get(str(run))
    return spark.read.schema(schemas.FETCH_ERRORS).parquet(folder) if folder else spark.createDataFrame([], schemas.FETCH_ERRORS)


def land_answers(answers: DataFrame, run: dt.datetime, landing: str, errors: str) -> None:
    """Land the answers of one run: append its bars, as far as they are not there yet, and store its failures.

    ``answers`` are stored rows of bars and failures, told apart by ``kind``
    (``bar`` or ``error``).  Exact repeats land once.  A run that stopped anywhere
    can be landed again: only missing bars are added, and the run's failures are
    replaced by those of tickers that still have no bars.  Raises ``NoBars`` if the run
    has no bars at all, after its failures are recorded.
    """
    spark = answers.sparkSession
    stamped = answers.withColumn("extracted_at", F.lit(run.isoformat(sep=" ")).cast("timestamp_ntz"))
    bars = stamped.where(F.col("kind") == "bar").select(*schemas.names(schemas.FEED))
    bars.subtract(_landed(spark, landing, run)).write.mode("append").parquet(landing)

    landed = _landed(spark, landing, run)
    failures = (stamped.where(F.col("kind") == "error")
                .withColumns({"error_id": F.xxhash64("ticker", "extracted_at"), "attempts": F.lit(1)})
                .select(*schemas.names(schemas.FETCH_ERRORS)).dropDuplicates(["ticker"]))
    # tickers that this try did not ask keep their failure
    earlier = run_failures(spark, run, errors).join(stamped.select("ticker").distinct(), "ticker", "left_anti")
    standing = failures.unionByName(earlier).join(landed.select("ticker").distinct(), "ticker", "left_anti")
    folder = versions.new_folder(errors)
    standing.select(*schemas.names(schemas.FETCH_ERRORS)).write.parquet(folder)
    versions.commit(spark, errors, {str(run): folder})
    if landed.isEmpty():
        raise NoBars(f"no ticker delivered bars in the run of {run}")


def land_history_files(spark: SparkSession, folders: list[str], run: dt.datetime, landing: str, errors: str) -> None:
    """Land histories that a provider exported as CSV files, as one run.

    A folder's files share one header, in the provider's own spelling and order; folders
    may differ, and columns that one lacks are NULL.  Each row names its ticker and company.
    Land a run again under the same ``run`` if it stopped: see ``land_answers``.
    """
    histories = [normalize_columns(spark.read.options(**CSV_OPTIONS).csv(folder)) for folder in folders]
    bars = conform(combine_bars(*histories), schemas.FEED).drop("extracted_at")
    none = F.lit(None).cast("string")
    land_answers(bars.withColumns({"kind": F.lit("bar"), "error_kind": none, "message": none}), run, landing, errors)


def run_outcome(spark: SparkSession, run: dt.datetime, landing: str, errors: str) -> DataFrame:
    """One row per ticker asked in a run: status, landed bars, missing closes and the failure."""
    missing = F.col("Close").isNull() | F.isnan("Close")
    delivered = _landed(spark, landing, run).groupBy("ticker").agg(
        F.count("*").alias("bars"), F.count_if(missing).alias("missing_closes"))
    none = F.lit(None).cast("string")
    return delivered.select("ticker", F.lit("SUCCESS").alias("status"), "bars", "missing_closes",
                            none.alias("error_kind"), none.alias("message")).union(
        run_failures(spark, run, errors).select("ticker", F.lit("FAILED"), F.lit(0).cast("long"), F.lit(0).cast("long"),
                        "error_kind", "message"))


def ingest_history(universe: DataFrame, provider: Callable, start: str, end: str,
                   extracted_at: dt.datetime, landing: str, errors: str,
                   partitions: int | None = None) -> tuple[int, int]:
    """Fetch every universe ticker's history and land it as one run.

    Appends bars to ``landing`` (the ``price_feed`` layout) and stores failures below
    ``errors`` (read them by ``failures_table``).  Returns the run's (bars, failed
    tickers).  ``partitions`` sets the fetch parallelism (default: one task
    per core of the cluster).

    A run that stopped can be fetched again under the same ``extracted_at``: see
    ``land_answers``.
    """
    spark = universe.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    fetched = (universe.select("ticker", "company_name").repartition(n)
               .mapInPandas(_fetch(provider, start, end), _OUT))
    # one pass over the provider: store everything once, then split the stored copy
    staged = f"{landing.rstrip('/')}/_staging_{extracted_at.strftime('%Y%m%dT%H%M%S')}_{uuid.uuid4().hex}"
    fetched.write.mode("errorifexists").parquet(staged)
    land_answers(spark.read.parquet(staged), extracted_at, landing, errors)
    totals = run_outcome(spark, extracted_at, landing, errors).agg(
        F.coalesce(F.sum("bars"), F.lit(0)), F.count_if(F.col("status") == "FAILED")).first()
    return int(totals[0]), int(totals[1])
