"""Exports round-trip exactly, in CSV and Parquet."""

import datetime as dt
import os
import tempfile

import pytest

from marketframe import schemas
from marketframe.operators.quality import InputError
from marketframe.sources.exports import (read_bars_csv, read_export, write_bars_by_ticker,
                                         write_bars_csv, write_sorted)

RUN = dt.datetime(2025, 3, 3, 6, 0, 0)
# made-up bars with awkward names: padding, commas, quotes, line breaks, non-ASCII letters
ROWS = [
    ("AB.Q", " Padded, Name ", dt.date(2025, 1, 6), 1.5, 2.25, 1.0, 2.0, 10, 0.0, None, RUN),
    ("AB.Q", " Padded, Name ", dt.date(2025, 1, 7), 2.0, 2.5, 1.75, 2.125, 0, 0.12, 2.0, RUN),
    ("CD", 'Qu"ote Ærø Ltd', dt.date(2025, 1, 6), 100.0, 101.0, 99.0, 100.5, 7, 0.0, 0.0, None),
    *[("LB", name, dt.date(2025, 1, day), 1.0, 1.0, 1.0, 1.0, 7, 0.0, 0.0, None) for day, name in enumerate(
        ["One\nTwo", "One\rTwo", "One\r\nTwo, \"Three\"", "\r", "Back\\slash\\", "\nEnd\r\n"], 1)],
]


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_combined_export_round_trip(spark, scratch, fmt):
    bars = spark.createDataFrame(ROWS, schemas.BARS)
    path = tempfile.mkdtemp(prefix="exp-", dir=scratch) + "/bars"
    write_sorted(bars, path, fmt)
    back = read_export(spark, path, schemas.BARS, schemas.BARS_REQUIRED, fmt)
    assert back.collect() == sorted(bars.collect(), key=lambda r: (r.ticker, r.date))


def test_per_ticker_folders(spark, scratch):
    bars = spark.createDataFrame(ROWS, schemas.BARS)
    path = tempfile.mkdtemp(prefix="byt-", dir=scratch) + "/by_ticker"
    write_bars_by_ticker(bars, path)
    folders = sorted(d for d in os.listdir(path) if d.startswith("ticker_key="))
    assert folders == ["ticker_key=AB_Q", "ticker_key=CD", "ticker_key=LB"]
    back = read_export(spark, path, schemas.BARS, schemas.BARS_REQUIRED, "csv")
    assert sorted(r.ticker for r in back.collect()) == ["AB.Q", "AB.Q", "CD"] + ["LB"] * 6


def test_ticker_folders_equal_those_of_sparks_writer(spark, scratch):
    # made-up tickers with characters that folder names escape
    tickers = ["^GS/PC", "EUR=X", "A B", "B%41", "[x]{y}", "a\\b", "'\"#*?:", "A.B", "A_B", "", None]
    bars = spark.createDataFrame([(t, *ROWS[i % len(ROWS)][1:]) for i, t in enumerate(tickers * 2)], schemas.BARS)
    path = tempfile.mkdtemp(prefix="own-", dir=scratch)
    write_bars_by_ticker(bars, f"{path}/new")
    write_bars_by_ticker(bars, f"{path}/spark", mode="append")

    def content(root):
        """The lines of every folder; rows of the same day may stand in any order."""
        found = {}
        for folder in os.listdir(root):
            if folder.startswith("ticker_key="):
                files = [f"{root}/{folder}/{f}" for f in os.listdir(f"{root}/{folder}") if f.startswith("part-")]
                found[folder] = sorted(line for f in files for line in open(f, "rb").read().split(b"\n"))
        return found

    assert content(f"{path}/new") == content(f"{path}/spark")
    assert os.path.exists(f"{path}/new/_SUCCESS")


def test_new_ticker_folders_hold_one_file_each(spark, scratch):
    """Hadoop would add a checksum file to each, and may start a process for every file that it makes."""
    bars = spark.range(300).selectExpr("concat('T', id) AS ticker", "'Some Co' AS company_name", "date'2025-01-06' AS date")
    path = tempfile.mkdtemp(prefix="many-", dir=scratch) + "/by_ticker"
    write_bars_by_ticker(bars, path)
    folders = [d for d in os.listdir(path) if d.startswith("ticker_key=")]
    assert len(folders) == 300
    assert all(os.listdir(f"{path}/{d}")[0].endswith(".csv") and len(os.listdir(f"{path}/{d}")) == 1 for d in folders)
    with pytest.raises(FileExistsError):
        write_bars_by_ticker(bars, path)


def test_missing_required_column_is_fatal(spark, scratch):
    bars = spark.createDataFrame(ROWS, schemas.BARS).drop("close")
    path = tempfile.mkdtemp(prefix="bad-", dir=scratch) + "/bars"
    write_sorted(bars, path, "csv")
    with pytest.raises(InputError, match="close"):
        read_export(spark, path, schemas.BARS, schemas.BARS_REQUIRED, "csv")


def test_optional_columns_may_be_absent(spark, scratch):
    bars = spark.createDataFrame(ROWS, schemas.BARS).drop("stock_splits", "extracted_at")
    path = tempfile.mkdtemp(prefix="opt-", dir=scratch) + "/bars"
    write_sorted(bars, path, "csv")
    back = read_export(spark, path, schemas.BARS, schemas.BARS_REQUIRED, "csv")
    assert back.columns == schemas.names(schemas.BARS)
    assert {r.stock_splits for r in back.collect()} == {None}


def test_named_csv_readers_and_writers(spark, scratch):
    bars = spark.createDataFrame(ROWS, schemas.BARS)
    path = tempfile.mkdtemp(prefix="csv-", dir=scratch) + "/bars"
    write_bars_csv(bars, path)
    assert read_bars_csv(spark, path).collect() == sorted(bars.collect(),
                                                          key=lambda r: (r.ticker, r.date))
    with pytest.raises(Exception):
        read_bars_csv(spark, path + "-missing")
