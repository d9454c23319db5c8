"""Builders for small hand-made inputs."""

import datetime as dt

from marketframe import schemas

RUN = dt.datetime(2025, 3, 3, 6, 0, 0)


def weekdays(n, start=dt.date(2025, 1, 6)):
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def bars_frame(spark, ticker, closes, volumes=None, highs=None, lows=None, name=None,
               start=dt.date(2025, 1, 6)):
    days = weekdays(len(closes), start)
    volumes = volumes or [1000] * len(closes)
    rows = []
    for i, (d, c, v) in enumerate(zip(days, closes, volumes)):
        h = highs[i] if highs else (None if c is None else c)
        lo = lows[i] if lows else (None if c is None else c)
        rows.append((ticker, name or f"{ticker} Corp", d, c, h, lo, c, v, 0.0, 0.0, RUN))
    return spark.createDataFrame(rows, schemas.BARS)


def universe(spark, rows):
    return spark.createDataFrame(rows, schemas.INSTRUMENTS)


def feed_rows(spark, rows):
    """Rows of (ticker, company, Date text, Open, High, Low, Close, Volume, run)."""
    full = [(t, n, d, o, h, lo, c, v, 0.0, 0.0, run) for (t, n, d, o, h, lo, c, v, run) in rows]
    return spark.createDataFrame(full, schemas.FEED)
