"""Job entry points: each takes ``(spark, source)`` where ``source`` is the
folder holding the landed tables (``price_feed``, ``instruments``,
``fetch_errors``, ``load_audit``; one Parquet dataset each) and returns the
job's result as a DataFrame.

Reports here run over the fact and dimension rows a default refresh would
store, derived lazily from the landed feed in the same plan; a deployment
that keeps the stored tables passes them to ``marketframe.plans.reports``
directly (see ``marketframe.plans.warehouse.current_tables``).
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe import schemas, session
from marketframe.operators import adjusted, bad_ticks, company_names, feed_history, forecasts, markets, quality, regimes
from marketframe.operators.bar_history import bar_history as _history
from marketframe.operators.bars import extract_raw_bars as _extract, lookback, trading_day
from marketframe.operators.exponential import exponential_indicators as _exponential
from marketframe.operators.indicators import add_indicators, compute_features as _features
from marketframe.operators.published import published_signals as _published
from marketframe.plans import dashboard, feature_store, refresh, reports, upsert
from marketframe.plans import warehouse as wh
from marketframe.sources import versions
from marketframe.sources.exports import read_export, read_features_csv, write_features_csv, write_sorted
from marketframe.sources.tables import load_source, table_path
from marketframe.streaming import feed_stream, silent_tickers


@dataclass
class Defaults:
    """Default parameters derived from the feed: the lookback end and the
    run time (the newest extraction run)."""

    as_of: dt.date
    run_ts: dt.datetime


def feed_defaults(feed: DataFrame) -> Defaults:
    # the texts of days are few, so each is parsed once instead of once a row
    days = feed.groupBy(F.substring("Date", 1, 10).alias("day")).agg(F.max("extracted_at").alias("ts"))
    row = days.agg(F.max(trading_day("day")).alias("d"), F.max("ts").alias("ts")).first()
    if row["d"] is None:
        raise ValueError("the feed holds no rows with a trading day")
    return Defaults(row["d"] + dt.timedelta(days=1), row["ts"])


class Pipeline:
    """The default chain over one source folder, built lazily."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark, self.source = spark, source
        self._instruments: DataFrame | None = None
        self._feed: DataFrame | None = None
        self._defaults: Defaults | None = None

    @property
    def instruments(self) -> DataFrame:
        """The universe, read on first use."""
        if self._instruments is None:
            self._instruments = load_source(self.spark, self.source, "instruments")
        return self._instruments

    @property
    def feed(self) -> DataFrame:
        """The landed feed, read (and its columns checked) on first use."""
        if self._feed is None:
            self._feed = load_source(self.spark, self.source, "price_feed")
        return self._feed

    @property
    def defaults(self) -> Defaults:
        """One small aggregate over the feed, which may have grown since any other job."""
        if self._defaults is None:
            self._defaults = feed_defaults(self.feed)
        return self._defaults

    def bars(self, by_range: bool = False) -> DataFrame:
        return _extract(self.feed, self.defaults.as_of, by_range=by_range)

    def bar_days(self) -> DataFrame:
        """The (ticker, date) pairs of ``bars``, from these two columns alone."""
        days = self.feed.select("ticker", "Date").withColumn("day", trading_day("Date"))
        days = days.select("ticker", F.col("day").alias("date")).where(F.col("date").isNotNull())
        return lookback(days, self.defaults.as_of).distinct()

    def features(self, by_range: bool = False) -> DataFrame:
        return _features(self.bars(by_range), self.instruments, self.defaults.run_ts)

    def prices(self) -> DataFrame:
        return wh.conform_prices(self.features(), self.defaults.run_ts)

    def metadata(self, prices: DataFrame | None = None) -> DataFrame:
        p = self.prices() if prices is None else prices
        return wh.build_stock_metadata(p, self.instruments, self.defaults.run_ts)

    def tables(self) -> tuple[DataFrame, DataFrame]:
        prices = self.prices()
        return prices, self.metadata(prices)


# --- extraction and features -------------------------------------------------

def extract_raw_bars(spark: SparkSession, source: str) -> DataFrame:
    """The extraction stage: checked read of the landed feed, the combined
    and per-ticker bar exports and the ingest summary; returns the stored
    combined export."""
    p = Pipeline(spark, source)
    exports = refresh.new_exports(_storage(spark, source, "extract_raw_bars"))
    path, _ = refresh.extract_stage(p.feed, p.instruments, exports, p.defaults.as_of)
    return read_export(spark, path, schemas.BARS, schemas.BARS_REQUIRED)


def compute_features(spark: SparkSession, source: str) -> DataFrame:
    """Extraction then the transform stage: features derived from the stored
    bar export, quality warnings, and the features export, read back."""
    p = Pipeline(spark, source)
    exports = refresh.new_exports(_storage(spark, source, "compute_features"))
    bars_path, _ = refresh.extract_stage(p.feed, p.instruments, exports, p.defaults.as_of)
    path, _ = refresh.transform_stage(spark, bars_path, p.instruments, p.defaults.run_ts, exports)
    return read_export(spark, path, schemas.FEATURES, schemas.FEATURES_REQUIRED)


# --- reports -----------------------------------------------------------------

def portfolio_snapshot(spark: SparkSession, source: str) -> DataFrame:
    return reports.portfolio_snapshot(*Pipeline(spark, source).tables())


def best_performers(spark: SparkSession, source: str) -> DataFrame:
    return reports.best_performers(*Pipeline(spark, source).tables())


def worst_performers(spark: SparkSession, source: str) -> DataFrame:
    return reports.worst_performers(*Pipeline(spark, source).tables())


def current_rsi(spark: SparkSession, source: str) -> DataFrame:
    return reports.current_rsi(*Pipeline(spark, source).tables())


def volatility_ranking(spark: SparkSession, source: str) -> DataFrame:
    return reports.volatility_ranking(*Pipeline(spark, source).tables())


def country_returns(spark: SparkSession, source: str) -> DataFrame:
    return reports.country_returns(*Pipeline(spark, source).tables())


def country_volatility(spark: SparkSession, source: str) -> DataFrame:
    return reports.country_volatility(*Pipeline(spark, source).tables())


def country_rsi_zones(spark: SparkSession, source: str) -> DataFrame:
    return reports.country_rsi_zones(*Pipeline(spark, source).tables())


def monthly_country_returns(spark: SparkSession, source: str) -> DataFrame:
    return reports.monthly_country_returns(*Pipeline(spark, source).tables())


def signal_counts(spark: SparkSession, source: str) -> DataFrame:
    return reports.signal_counts(*Pipeline(spark, source).tables())


def price_vs_average(spark: SparkSession, source: str) -> DataFrame:
    return reports.price_vs_average(*Pipeline(spark, source).tables())


def sector_returns(spark: SparkSession, source: str) -> DataFrame:
    return reports.sector_returns(*Pipeline(spark, source).tables())


def top_moves(spark: SparkSession, source: str) -> DataFrame:
    return reports.top_moves(Pipeline(spark, source).prices())


def signal_change_points(spark: SparkSession, source: str) -> DataFrame:
    return reports.signal_change_points(Pipeline(spark, source).prices())


def current_signal_streak(spark: SparkSession, source: str) -> DataFrame:
    return reports.current_signal_streak(Pipeline(spark, source).prices())


def latest_per_ticker(spark: SparkSession, source: str) -> DataFrame:
    return reports.latest_rows(Pipeline(spark, source).prices())


def latest_signal_distribution(spark: SparkSession, source: str) -> DataFrame:
    return reports.latest_signal_distribution(Pipeline(spark, source).prices())


def signal_distribution(spark: SparkSession, source: str) -> DataFrame:
    return reports.signal_distribution(Pipeline(spark, source).prices())


def rsi_zone_distribution(spark: SparkSession, source: str) -> DataFrame:
    return reports.rsi_zone_distribution(Pipeline(spark, source).prices())


def feature_summary(spark: SparkSession, source: str) -> DataFrame:
    return reports.feature_summary(Pipeline(spark, source).features())


def preview_features(spark: SparkSession, source: str) -> DataFrame:
    return reports.preview(Pipeline(spark, source).features())


def approx_return_quantiles(spark: SparkSession, source: str) -> DataFrame:
    return reports.approx_return_quantiles(Pipeline(spark, source).prices())


def portfolio_kpis(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.portfolio_kpis(Pipeline(spark, source).prices())


def ticker_kpis(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.ticker_kpis(Pipeline(spark, source).prices())


def ticker_trends(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.ticker_trends(Pipeline(spark, source).prices())


def return_histogram(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.return_histogram(Pipeline(spark, source).prices())


def market_leaders(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.market_leaders(*Pipeline(spark, source).tables())


def ticker_scorecard(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.ticker_scorecard(*Pipeline(spark, source).tables())


def country_scorecard(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.country_scorecard(*Pipeline(spark, source).tables())



# --- quality checks ------------------------------------------------------------

def input_check(spark: SparkSession, source: str) -> DataFrame:
    """Required columns and rows of the landed feed, as landed (no schema)."""
    return quality.input_check(spark, spark.read.parquet(table_path(source, "price_feed")))


def invalid_closes(spark: SparkSession, source: str) -> DataFrame:
    return quality.invalid_closes(Pipeline(spark, source).bars())


def null_profile(spark: SparkSession, source: str) -> DataFrame:
    return quality.null_profile(Pipeline(spark, source).bars())


def duplicate_keys(spark: SparkSession, source: str) -> DataFrame:
    return quality.duplicate_keys(Pipeline(spark, source).feed)


def thin_series(spark: SparkSession, source: str) -> DataFrame:
    return quality.thin_series(Pipeline(spark, source).features())


def unknown_tickers(spark: SparkSession, source: str) -> DataFrame:
    p = Pipeline(spark, source)
    return quality.unknown_tickers(p.bar_days(), p.instruments)


def company_name_mismatches(spark: SparkSession, source: str) -> DataFrame:
    p = Pipeline(spark, source)
    return quality.company_name_mismatches(p.bars(), p.instruments)


def ticker_coverage(spark: SparkSession, source: str) -> DataFrame:
    return quality.ticker_coverage(Pipeline(spark, source).bar_days())


def dataset_summary(spark: SparkSession, source: str) -> DataFrame:
    return quality.dataset_summary(Pipeline(spark, source).bar_days())


def stale_tickers(spark: SparkSession, source: str) -> DataFrame:
    return quality.stale_tickers(Pipeline(spark, source).bar_days())


def corporate_actions(spark: SparkSession, source: str) -> DataFrame:
    return quality.corporate_actions(Pipeline(spark, source).bars())


def exchange_coverage(spark: SparkSession, source: str) -> DataFrame:
    p = Pipeline(spark, source)
    return quality.exchange_coverage(p.bar_days(), p.instruments)


def split_basis_breaks(spark: SparkSession, source: str) -> DataFrame:
    p = Pipeline(spark, source)
    return quality.split_basis_breaks(p.feed, p.bars())


def refetch_plan(spark: SparkSession, source: str) -> DataFrame:
    p = Pipeline(spark, source)
    return adjusted.refetch_plan(p.bar_days(), p.instruments)


# --- bars on today's price basis ----------------------------------------------------

def adjust_price_basis(spark: SparkSession, source: str) -> DataFrame:
    """Write the adjusted bars as a table that ``compute_features`` can read; return it."""
    path = f"{refresh.new_exports(_storage(spark, source, 'adjust_price_basis'))}/bars"
    write_sorted(adjusted.adjust_price_basis(Pipeline(spark, source).bars(by_range=True)), path)
    return spark.read.parquet(path)


def exponential_indicators(spark: SparkSession, source: str) -> DataFrame:
    return _exponential(adjusted.adjust_price_basis(Pipeline(spark, source).bars()))


def quarantine_bad_ticks(spark: SparkSession, source: str) -> DataFrame:
    """Write the bars in two tables, the bad and the good ones; return the bad ones.

    Below the folder of the newest version (``versions.current``), ``bad=false`` can be
    read by ``compute_features`` in place of the landed bars.
    """
    root = _storage(spark, source, "quarantine_bad_ticks")
    path = versions.new_folder(root)
    bars = bad_ticks.mark_bad_ticks(adjusted.adjust_price_basis(Pipeline(spark, source).bars()))
    bars.write.partitionBy("bad").parquet(path)
    versions.commit(spark, root, {"bars": path})
    return (spark.read.schema(bars.schema).parquet(path).where("bad")
            .select("ticker", "date", "close", "expected_close", "deviation_pct"))


def settle_company_names(spark: SparkSession, source: str) -> DataFrame:
    """Write the bars with one company name per ticker; return what changed for each ticker.

    ``compute_features`` can read the newest version (``versions.current``) in place of the
    landed bars.
    """
    p = Pipeline(spark, source)
    root = _storage(spark, source, "settle_company_names")
    path = versions.new_folder(root)
    company_names.settle_names(p.bars(), p.instruments).write.parquet(path)
    versions.commit(spark, root, {"bars": path})
    return company_names.name_changes(spark.read.parquet(path))


def backtest_signals(spark: SparkSession, source: str) -> DataFrame:
    marked = add_indicators(Pipeline(spark, source).bars())
    # days without a return have no features and thus no signal
    signal = F.when(F.col("daily_return_pct").isNotNull(), F.col("signal"))
    return adjusted.backtest_signals(adjusted.adjust_price_basis(marked.withColumn("signal", signal)))


def market_risk(spark: SparkSession, source: str) -> DataFrame:
    p = Pipeline(spark, source)
    return adjusted.market_risk(adjusted.adjust_price_basis(p.bars()), p.instruments)


def country_index(spark: SparkSession, source: str) -> DataFrame:
    return markets.country_index(_stored_returns(spark, source, "country_index"), Pipeline(spark, source).instruments)


def sector_peers(spark: SparkSession, source: str) -> DataFrame:
    p = Pipeline(spark, source)
    return markets.sector_peers(_returns(p), p.instruments)


def forecast_volatility(spark: SparkSession, source: str) -> DataFrame:
    return forecasts.forecast_volatility(_stored_returns(spark, source, "forecast_volatility"))


def volatility_regimes(spark: SparkSession, source: str) -> DataFrame:
    return regimes.volatility_regimes(_returns(Pipeline(spark, source)))


def _returns(p: Pipeline) -> DataFrame:
    """Daily returns of all tickers on today's price basis."""
    return markets.daily_returns(adjusted.adjust_price_basis(p.bars()))


def _stored_returns(spark: SparkSession, source: str, job: str) -> DataFrame:
    """The daily returns as a table, for jobs that go over them several times: the feed is reduced once."""
    path = f"{refresh.new_exports(_storage(spark, source, job))}/returns"
    _returns(Pipeline(spark, source)).write.parquet(path)
    return spark.read.parquet(path)


def export_features(spark: SparkSession, source: str) -> DataFrame:
    """Write the features as sorted CSV files in place of the last export; return what reads back.

    Other tools find the current files by ``versions.current``.
    """
    root = _storage(spark, source, "export_features")
    path = versions.new_folder(root)
    write_features_csv(Pipeline(spark, source).features(by_range=True), path)
    versions.commit(spark, root, {"features": path})
    stored = read_features_csv(spark, versions.current(spark, root)["features"])
    quality.require_input(stored, schemas.FEATURES_REQUIRED, "features")
    return stored


def constraint_violations(spark: SparkSession, source: str) -> DataFrame:
    """The seven load checks over the candidate fact and dimension rows."""
    return wh.constraint_violations(*Pipeline(spark, source).tables())


# --- feed history and audit -------------------------------------------------------

def late_arrivals(spark: SparkSession, source: str) -> DataFrame:
    return feed_history.late_arrivals(Pipeline(spark, source).feed)


def price_revisions(spark: SparkSession, source: str) -> DataFrame:
    return feed_history.price_revisions(Pipeline(spark, source).feed)


def fetch_failures(spark: SparkSession, source: str) -> DataFrame:
    return feed_history.fetch_failures(load_source(spark, source, "fetch_errors"),
                                       Pipeline(spark, source).feed)


def trace_feed_rows(spark: SparkSession, source: str) -> DataFrame:
    p = Pipeline(spark, source)
    return feed_history.trace_feed_rows(p.feed, p.defaults.as_of)


def ingest_summary(spark: SparkSession, source: str) -> DataFrame:
    p = Pipeline(spark, source)
    return feed_history.ingest_summary(p.feed, p.instruments)


def catch_up_runs(spark: SparkSession, source: str) -> DataFrame:
    return feed_history.catch_up_runs(Pipeline(spark, source).feed,
                                      load_source(spark, source, "load_audit"))


def refresh_lag(spark: SparkSession, source: str) -> DataFrame:
    return feed_history.refresh_lag(Pipeline(spark, source).feed, load_source(spark, source, "load_audit"))


def run_health(spark: SparkSession, source: str) -> DataFrame:
    return feed_history.run_health(load_source(spark, source, "load_audit"))


def latest_good_load(spark: SparkSession, source: str) -> DataFrame:
    return feed_history.latest_good_load(load_source(spark, source, "load_audit"))


# --- warehouse refresh -----------------------------------------------------------

def next_run_id(*audits: DataFrame) -> int:
    """The run id after the newest one in any of the audit histories."""
    tops = [audit.agg(F.max("run_id")).first()[0] for audit in audits]
    return 1 + max((int(top) for top in tops if top is not None), default=0)


def _storage(spark: SparkSession, source: str, job: str) -> str:
    """A job's own storage folder for this source, on any file system.

    The folder belongs to the source's path, so a feed that has grown is merged
    into what is stored.  A feed with other contents needs another path or
    another ``spark.marketframe.storage``: stored bars of the old one would stay.
    """
    return session.job_root(spark, source, job)


def _refreshed(spark: SparkSession, source: str, job: str) -> refresh.RefreshResult:
    """One attempt; whatever can't be read fails its extract stage and is audited."""
    p = Pipeline(spark, source)
    root = _storage(spark, source, job)
    try:
        history = [load_source(spark, source, "load_audit")]
    except AnalysisException:  # the job's own log still numbers its runs
        history = []
    run_id = next_run_id(*history, wh.read_audit(spark, root))
    try:
        defaults = p.defaults
    except Exception:
        defaults = Defaults(None, session_now())
    return refresh.run_daily_refresh(spark, lambda: p.feed, lambda: p.instruments, root, run_id, defaults.run_ts,
                                     defaults.as_of)


def session_now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def _loaded(spark: SparkSession, source: str, job: str) -> refresh.RefreshResult:
    result = _refreshed(spark, source, job)
    if result.status != "SUCCESS":
        raise RuntimeError(result.audit.first()["notes"])
    return result


def run_daily_refresh(spark: SparkSession, source: str) -> DataFrame:
    """One refresh attempt; the audit row it appended."""
    return _refreshed(spark, source, "run_daily_refresh").audit


def load_stock_prices(spark: SparkSession, source: str) -> DataFrame:
    """Refresh, then the stored fact table read back."""
    result = _loaded(spark, source, "load_stock_prices")
    return wh.read_run_tables(spark, result.location)[0]


def build_stock_metadata(spark: SparkSession, source: str) -> DataFrame:
    """Refresh, then the stored dimension table read back."""
    result = _loaded(spark, source, "build_stock_metadata")
    return wh.read_run_tables(spark, result.location)[1]


def verify_load(spark: SparkSession, source: str) -> DataFrame:
    result = _loaded(spark, source, "verify_load")
    return wh.verify_load(spark, result.location, result.rows_inserted)


def publish_dashboard_datasets(spark: SparkSession, source: str) -> DataFrame:
    """Refresh, then write every dashboard dataset from the stored tables."""
    root = _storage(spark, source, "publish_dashboard_datasets")
    result = _loaded(spark, source, "publish_dashboard_datasets")
    prices, metadata = wh.current_tables(spark, root)
    out = f"{root}/dashboard/{os.path.basename(result.location)}"
    return dashboard.publish_dashboard_datasets(prices, metadata, out)


# --- incremental and streaming ------------------------------------------------------

def bar_history(spark: SparkSession, source: str) -> DataFrame:
    """Write every version of each bar as a table; return it."""
    path = f"{refresh.new_exports(_storage(spark, source, 'bar_history'))}/bar_history"
    # the windows leave each ticker's rows together and in order, so no further shuffle
    _history(Pipeline(spark, source).feed).write.parquet(path)
    return spark.read.parquet(path)


def published_signals(spark: SparkSession, source: str) -> DataFrame:
    return _published(_history(Pipeline(spark, source).feed))


def upsert_feed_runs(spark: SparkSession, source: str) -> DataFrame:
    """Merge every landed file not merged yet into the stored bars table."""
    table = f"{_storage(spark, source, 'upsert_feed_runs')}/bars"
    return upsert.upsert_landed_files(spark, table_path(source, "price_feed"), table)


def update_features(spark: SparkSession, source: str) -> DataFrame:
    """Merge newly landed files into the stored bars, then bring the stored features up to them."""
    p = Pipeline(spark, source)
    root = _storage(spark, source, "update_features")
    upsert.upsert_landed_files(spark, table_path(source, "price_feed"), f"{root}/bars")
    return feature_store.update_features(spark, f"{root}/bars", f"{root}/features", p.instruments, session_now())


def stream_latest_bars(spark: SparkSession, source: str) -> DataFrame:
    """Stream the landed feed into the current bars table; return the table."""
    root = _storage(spark, source, "stream_latest_bars")
    feed_stream.stream_latest_bars(spark, table_path(source, "price_feed"), f"{root}/bars",
                                   f"{root}/checkpoint")
    return feed_stream.current_bars(spark, f"{root}/bars")


def stream_silent_tickers(spark: SparkSession, source: str) -> DataFrame:
    """Stream the landed feed into the alerts about silent tickers; return these."""
    root = _storage(spark, source, "stream_silent_tickers")
    silent_tickers.stream_silent_tickers(spark, table_path(source, "price_feed"), f"{root}/alerts", f"{root}/checkpoint")
    return silent_tickers.current_alerts(spark, f"{root}/alerts")


def stream_run_quality(spark: SparkSession, source: str) -> DataFrame:
    """Stream the landed feed into the quality log; return the per-run report."""
    root = _storage(spark, source, "run_quality")
    feed_stream.stream_run_quality(spark, table_path(source, "price_feed"), f"{root}/log",
                                   f"{root}/checkpoint")
    return feed_stream.run_quality(spark, f"{root}/log")
