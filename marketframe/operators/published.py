"""Each day's signal as it was first published, beside today's.

Bars arrive late and are revised, so a signal derived today may differ from the one that
readers saw.  The versions of a ticker's bars are replayed run by run, and only the days
that a run may have brought into the features are looked at.  Spark deals the tickers to
tasks, and what one ticker needs is bounded by the calendar.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from marketframe.functions.labels import BUY, HOLD, INSUFFICIENT, SELL

SIGNALS = "ticker string, date date, published_at timestamp_ntz, published_signal string, current_signal string"


def _labels(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    return np.select([np.isnan(short) | np.isnan(long), short > long, short < long], [INSUFFICIENT, BUY, SELL], HOLD).astype(object)


def signals(closes: np.ndarray) -> np.ndarray:
    """The signal of every bar in date order, None where the features have no row for lack of a return."""
    ticks = np.rint(closes * 1e4)
    known = ~np.isnan(ticks)
    sums, held = np.r_[0, np.cumsum(np.where(known, ticks, 0))], np.r_[0, np.cumsum(known)]

    def average(n: int) -> np.ndarray:
        out = np.full(len(closes), np.nan)
        full = held[n:] - held[:-n] == n
        out[n - 1:][full] = np.rint((sums[n:] - sums[:-n])[full] / n)
        return out
    out = _labels(average(7), average(21))
    before = np.r_[np.nan, closes[:-1]]
    out[~known | np.isnan(before) | (before == 0)] = None
    return out


def _replay(versions: pd.DataFrame) -> pd.DataFrame:
    versions = versions[versions["valid_from"].notna()].sort_values("valid_from", kind="stable")
    runs, dates = versions["valid_from"].to_numpy(), versions["date"].to_numpy()
    starts = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]]) if len(runs) else []
    days, closes, ticks = [], [], []  # what has landed, in date order
    published: dict = {}  # day: its first run and the sums of its last 7 and 21 closes then
    values = versions["close"].to_numpy(float)
    values, rounded = values.tolist(), np.rint(values * 1e4).tolist()
    for start, end in zip(starts, [*starts[1:], len(runs)]):
        for i in range(start, end):
            at = bisect_left(days, dates[i])
            if at == len(days) or days[at] != dates[i]:
                days.insert(at, dates[i]), closes.insert(at, None), ticks.insert(at, None)
            closes[at], ticks[at] = values[i], rounded[i]
        for i in range(start, end):
            at = bisect_left(days, dates[i])
            # a bar brings its own return and the next one
            for j in range(max(at, 1), min(at + 2, len(days))):
                if days[j] not in published and closes[j] == closes[j] and closes[j - 1] == closes[j - 1] and closes[j - 1] != 0:
                    last = ticks[j - 20:j + 1] if j >= 20 else [np.nan]
                    published[days[j]] = runs[start], sum(last[-7:]), sum(last)
    now = dict(zip(days, signals(np.array(closes, float)))) if days else {}
    kept = sorted(published)
    short, long = (np.array([published[day][i] for day in kept], float) for i in (1, 2))
    return pd.DataFrame({"ticker": versions["ticker"].iloc[0] if kept else None, "date": kept,
                         "published_at": [published[day][0] for day in kept],
                         "published_signal": _labels(np.rint(short / 7), np.rint(long / 21)), "current_signal": [now[day] for day in kept]})


def published_signals(history: DataFrame) -> DataFrame:
    """For every day that the features ever held: when its row first appeared, its signal then and its signal now.

    ``history`` has the versions of every bar (see ``bar_history``).  The present signal is
    NULL if the features no longer hold the day.
    """
    return history.select("ticker", "date", "close", "valid_from").groupBy("ticker").applyInPandas(_replay, SIGNALS)
