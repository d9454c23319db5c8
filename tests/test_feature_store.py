"""Stored features follow late, revised and new bars, and stay as they are elsewhere."""

import datetime as dt
import random
import tempfile

import pytest

from marketframe.operators.bars import normalized_feed
from marketframe.operators.indicators import compute_features
from marketframe.plans import feature_store, upsert
from marketframe.sources import versions
from tests.helpers import feed_rows, universe, weekdays

DAYS = weekdays(260, dt.date(2024, 1, 1))
RUN = dt.datetime(2025, 2, 1, 6)


def bar(ticker, day, close, run=0):
    """A made-up bar as a provider delivers it."""
    return (ticker, f"{ticker} plc", f"{day} 00:00:00+00:00", close, close, close, close, 100.0, RUN + dt.timedelta(days=run))


@pytest.fixture(scope="module")
def walks():
    rng = random.Random(2)
    walks = {t: [round(50 * rng.uniform(0.8, 1.2), 2) for _ in DAYS] for t in ("AAA", "BBB", "CCC")}
    return walks


def batches(walks):
    """Batches of rows: a start, new days, and every kind of late or revised bar."""
    thin = DAYS[::40] + DAYS[-3:]  # far fewer than fifty bars in any half year
    yield [bar(t, d, c) for t in ("AAA", "BBB") for d, c in list(zip(DAYS, walks[t]))[5:-6] if (t, d) != ("AAA", DAYS[60])] \
        + [bar("THIN", d, 5.0 + i) for i, d in enumerate(thin[:-2])]
    yield [bar(t, d, c, 1) for t in ("AAA", "BBB") for d, c in list(zip(DAYS, walks[t]))[-7:]] + [bar("THIN", thin[-2], 4.0, 1)]
    yield [bar("AAA", DAYS[60], 44.0, 2), bar("THIN", thin[-1], 3.0, 2)]  # a bar that was missing
    yield [bar("BBB", DAYS[100], None, 3), bar("BBB", DAYS[-1], 0.0, 3)]  # closes withdrawn, so returns disappear
    yield [bar("AAA", DAYS[5], 10.0, 4)]  # a new base for all cumulative returns
    yield [bar("BBB", DAYS[2], 60.0, 5)] + [bar("CCC", d, c, 5) for d, c in zip(DAYS, walks["CCC"])]  # earlier first bar, new ticker
    yield [bar("AAA", DAYS[5], 11.0, 3)]  # an older fetch changes nothing


def test_updates_equal_a_full_derivation(spark, scratch, walks):
    listed = universe(spark, [("AAA", "A", "NXE", "N", "S")])
    root = tempfile.mkdtemp(prefix="features-", dir=scratch)
    landed, before = [], {}
    for i, rows in enumerate(batches(walks)):
        landed += rows
        upsert.merge_rows(spark, normalized_feed(feed_rows(spark, rows)), f"{root}/bars")
        at = dt.datetime(2025, 3, 1 + i)
        found = feature_store.update_features(spark, f"{root}/bars", f"{root}/features", listed, at).collect()
        full = compute_features(upsert.full_rebuild(feed_rows(spark, landed)), listed, at).collect()
        place = found[0].__fields__.index("transformed_at")
        now = {(r.ticker, r.date): tuple(r) for r in found}
        assert len(now) == len(found)
        want = {(r.ticker, r.date): tuple(r) for r in full}
        assert {k: v[:place] + v[place + 1:] for k, v in now.items()} == {k: v[:place] + v[place + 1:] for k, v in want.items()}
        # rows of tickers without changed bars stay as they are, and so do rows before a change
        changed = {r[0] for r in rows}
        assert all(now[k] == v for k, v in before.items() if k[0] not in changed)
        if i == 2:
            anew = {k[1] for k, v in now.items() if v[place] == at and k[0] == "AAA"}
            assert anew == set(DAYS[60:110])
        before = now


def test_a_stopped_update_is_done_again(spark, scratch, walks, monkeypatch):
    listed = universe(spark, [])
    root = tempfile.mkdtemp(prefix="stopped-", dir=scratch)
    places = f"{root}/bars", f"{root}/features"
    rows = [bar("AAA", d, c) for d, c in zip(DAYS[:60], walks["AAA"])]
    upsert.merge_rows(spark, normalized_feed(feed_rows(spark, rows)), places[0])

    def stop(*_):
        raise KeyboardInterrupt
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(versions, "commit", stop)
        feature_store.update_features(spark, *places, listed, RUN)
    assert feature_store.read_features(spark, places[1], listed).isEmpty()
    assert feature_store.update_features(spark, *places, listed, RUN).count() == 59
    later = feature_store.update_features(spark, *places, listed, RUN + dt.timedelta(days=1))
    assert {r.transformed_at for r in later.collect()} == {RUN}  # nothing changed, nothing derived


def test_only_bars_of_known_months_are_compared(spark, scratch):
    root = tempfile.mkdtemp(prefix="months-", dir=scratch)
    compared = []
    for rows in ([bar("AAA", d, 5.0) for d in DAYS[:30]], [bar("AAA", DAYS[3], 6.0, 1)] + [bar("AAA", d, 7.0, 1) for d in DAYS[50:60]]):
        upsert.merge_rows(spark, normalized_feed(feed_rows(spark, rows)), f"{root}/bars")
        feature_store.update_features(spark, f"{root}/bars", f"{root}/features", universe(spark, []), RUN)
        folder = versions.current(spark, f"{root}/features")["first"].rsplit("/", 1)[0]
        compared.append([r.date for r in spark.read.parquet(f"{folder}/changed").collect()])
    assert compared == [[], [DAYS[3]]]
