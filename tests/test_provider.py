"""Landing provider history on the executors; a failing ticker is recorded."""

import datetime as dt
import tempfile

import pandas as pd
import pytest

from marketframe.operators.bars import extract_raw_bars
from marketframe.sources.provider import (NoBars, failures_table, ingest_history, land_answers, land_history_files,
                                          run_outcome)
from marketframe.sources.tables import read_price_feed
from tests.helpers import universe


def fake_provider(ticker, company_name, start, end):
    """A made-up quote service: a fixed walk per ticker, nothing for EMPTY,
    an error for BROKEN."""
    if ticker == "EMPTY":
        return pd.DataFrame()
    if ticker == "BROKEN":
        raise TimeoutError("upstream timed out")
    days = pd.bdate_range(start, end, tz="Asia/Kolkata")
    base = 100.0 + len(ticker)
    return pd.DataFrame({"Open": base, "High": base + 1, "Low": base - 1,
                         "Close": [base + i * 0.5 for i in range(len(days))],
                         "Volume": 1000.0, "Dividends": 0.0, "Stock Splits": 0.0},
                        index=pd.Index(days, name="Date"))


def test_ingest_lands_bars_and_records_failures(spark, scratch):
    uni = universe(spark, [("AAA", "A plc", "NXE", "N", "S"), ("EMPTY", "E plc", "NXE", "N", "S"),
                           ("BROKEN", "B plc", "NXE", "N", "S")])
    root = tempfile.mkdtemp(prefix="ingest-", dir=scratch)
    run = dt.datetime(2025, 1, 10, 6, 0, 0)
    rows, fails = ingest_history(uni, fake_provider, "2025-01-06", "2025-01-10", run,
                                 f"{root}/price_feed", f"{root}/fetch_errors", partitions=3)
    assert (rows, fails) == (5, 2)
    feed = read_price_feed(spark, f"{root}/price_feed")
    bars = extract_raw_bars(feed, "2025-01-11").orderBy("date").collect()
    assert [b.date.day for b in bars] == [6, 7, 8, 9, 10]  # local midnight keeps its day
    assert bars[-1].close == 105.0 and bars[0].extracted_at == run
    errors = {r.ticker: r.error_kind for r in failures_table(spark, f"{root}/fetch_errors").collect()}
    assert errors == {"EMPTY": "EMPTY", "BROKEN": "TimeoutError"}


RUN = dt.datetime(2025, 1, 10, 6, 0, 0)
ANSWERS = ("kind string, ticker string, company_name string, Date string, Open double, High double, Low double, "
           "Close double, Volume double, Dividends double, Stock_Splits double, error_kind string, message string")


def bar(ticker, day, close):
    return ("bar", ticker, "A plc", f"2025-01-0{day} 00:00:00+00:00", 1.0, 1.0, 1.0, close, 5.0, 0.0, 0.0, None, None)


def failure(ticker, message):
    return ("error", ticker, "A plc", *[None] * 8, "TIMEOUT", message)


def test_a_stopped_run_can_be_landed_again(spark, scratch):
    root = tempfile.mkdtemp(prefix="retry-", dir=scratch)
    places = f"{root}/price_feed", f"{root}/fetch_errors"
    long_message = "made-up provider text " * 60

    def land(rows):
        land_answers(spark.createDataFrame(rows, ANSWERS), RUN, *places)
        return [tuple(r) for r in run_outcome(spark, RUN, *places).orderBy("ticker").collect()]

    # the first try got only half of AAA and failed for BBB and CCC
    first = land([bar("AAA", 6, 1.0), failure("BBB", "slow"), failure("CCC", long_message)])
    assert first == [("AAA", "SUCCESS", 1, 0, None, None), ("BBB", "FAILED", 0, 0, "TIMEOUT", "slow"),
                     ("CCC", "FAILED", 0, 0, "TIMEOUT", long_message)]
    whole = [bar("AAA", 6, 1.0), bar("AAA", 7, float("nan")), bar("AAA", 7, float("nan")), bar("AAA", 8, None),
             bar("BBB", 6, 2.0), failure("CCC", long_message)]
    expected = [("AAA", "SUCCESS", 3, 2, None, None), ("BBB", "SUCCESS", 1, 0, None, None),
                ("CCC", "FAILED", 0, 0, "TIMEOUT", long_message)]
    assert land(whole) == expected
    assert land(whole) == expected
    # the stored table holds no failure of BBB any more, and a try for one ticker leaves the others alone
    assert [r.ticker for r in failures_table(spark, places[1]).collect()] == ["CCC"]
    assert land([bar("AAA", 6, 1.0)]) == expected


def test_a_run_without_any_bars_fails(spark, scratch):
    root = tempfile.mkdtemp(prefix="no-bars-", dir=scratch)
    answers = spark.createDataFrame([failure("AAA", None)], ANSWERS)
    with pytest.raises(NoBars):
        land_answers(answers, RUN, f"{root}/price_feed", f"{root}/fetch_errors")
    assert run_outcome(spark, RUN, f"{root}/price_feed", f"{root}/fetch_errors").first().status == "FAILED"


def without_close(ticker, company_name, start, end):
    """A made-up quote service that leaves out the closes of one ticker."""
    history = fake_provider(ticker, company_name, start, end)
    return history.drop(columns="Close") if ticker == "BAD" else history


def test_an_answer_without_a_price_column_is_a_failure(spark, scratch):
    uni = universe(spark, [("AAA", "A plc", "NXE", "N", "S"), ("BAD", "B plc", "NXE", "N", "S")])
    root = tempfile.mkdtemp(prefix="no-close-", dir=scratch)
    places = f"{root}/price_feed", f"{root}/fetch_errors"
    assert ingest_history(uni, without_close, "2025-01-06", "2025-01-10", RUN, *places, partitions=2) == (5, 1)
    bad = run_outcome(spark, RUN, *places).where("status = 'FAILED'").first()
    assert (bad.ticker, bad.error_kind) == ("BAD", "MissingPrices") and "Close" in bad.message


def test_exported_histories_land_as_one_run(spark, scratch):
    root = tempfile.mkdtemp(prefix="files-", dir=scratch)
    # made-up exports of two providers, one without dividends and splits
    spark.createDataFrame([("2025-01-06 00:00:00+05:30", 1.0, 2.0, 0.5, 1.5, 7, "A, \nplc", "AAA", 0.1, 2.0)],
                          "Date string, Open double, High double, Low double, Close double, Volume long, Company_Name string, "
                          "Ticker string, Dividends double, `Stock Splits` double").write.option("header", True).csv(f"{root}/one")
    spark.createDataFrame([("BBB", "B", "2025-01-07 00:00:00+00:00", 3.0, 3.0, 3.0, None, 5.5)] * 2,
                          "ticker string, `Company Name` string, date string, open double, high double, low double, close double, "
                          "volume double").write.option("header", True).csv(f"{root}/two")
    places = f"{root}/price_feed", f"{root}/fetch_errors"
    for _ in range(2):
        land_history_files(spark, [f"{root}/one", f"{root}/two"], RUN, *places)
    rows = sorted(map(tuple, read_price_feed(spark, places[0]).collect()))
    assert rows == [("AAA", "A, \nplc", "2025-01-06 00:00:00+05:30", 1.0, 2.0, 0.5, 1.5, 7.0, 0.1, 2.0, RUN),
                    ("BBB", "B", "2025-01-07 00:00:00+00:00", 3.0, 3.0, 3.0, None, 5.5, None, None, RUN)]
    assert extract_raw_bars(read_price_feed(spark, places[0]), "2025-01-08").count() == 2
