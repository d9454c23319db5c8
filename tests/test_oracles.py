"""Each job against its oracle SQL, run in DuckDB over the same tables."""

import pytest

from marketframe import jobs, testing
from marketframe.operators import bars, feed_history, indicators, quality
from marketframe.plans import dashboard, reports, warehouse
from marketframe.streaming import feed_stream

CASES = {
    "extract_raw_bars": (jobs.extract_raw_bars, bars.EXTRACT_RAW_BARS_SQL),
    "compute_features": (jobs.compute_features, indicators.COMPUTE_FEATURES_SQL),
    "load_stock_prices": (jobs.load_stock_prices, warehouse.LOAD_STOCK_PRICES_SQL),
    "build_stock_metadata": (jobs.build_stock_metadata, warehouse.BUILD_STOCK_METADATA_SQL),
    "verify_load": (jobs.verify_load, warehouse.VERIFY_LOAD_SQL),
    "constraint_violations": (jobs.constraint_violations, warehouse.CONSTRAINT_VIOLATIONS_SQL),
    "upsert_feed_runs": (jobs.upsert_feed_runs, bars.ALL_BARS_SQL),
    "stream_latest_bars": (jobs.stream_latest_bars, bars.ALL_BARS_SQL),
    "stream_run_quality": (jobs.stream_run_quality, feed_stream.STREAM_RUN_QUALITY_SQL),
    "input_check": (jobs.input_check, quality.INPUT_CHECK_SQL),
    "invalid_closes": (jobs.invalid_closes, quality.INVALID_CLOSES_SQL),
    "null_profile": (jobs.null_profile, quality.NULL_PROFILE_SQL),
    "duplicate_keys": (jobs.duplicate_keys, quality.DUPLICATE_KEYS_SQL),
    "thin_series": (jobs.thin_series, quality.THIN_SERIES_SQL),
    "unknown_tickers": (jobs.unknown_tickers, quality.UNKNOWN_TICKERS_SQL),
    "company_name_mismatches": (jobs.company_name_mismatches,
                                quality.COMPANY_NAME_MISMATCHES_SQL),
    "ticker_coverage": (jobs.ticker_coverage, quality.TICKER_COVERAGE_SQL),
    "dataset_summary": (jobs.dataset_summary, quality.DATASET_SUMMARY_SQL),
    "stale_tickers": (jobs.stale_tickers, quality.STALE_TICKERS_SQL),
    "late_arrivals": (jobs.late_arrivals, feed_history.LATE_ARRIVALS_SQL),
    "price_revisions": (jobs.price_revisions, feed_history.PRICE_REVISIONS_SQL),
    "fetch_failures": (jobs.fetch_failures, feed_history.FETCH_FAILURES_SQL),
    "ingest_summary": (jobs.ingest_summary, feed_history.INGEST_SUMMARY_SQL),
    "catch_up_runs": (jobs.catch_up_runs, feed_history.CATCH_UP_RUNS_SQL),
    "run_health": (jobs.run_health, feed_history.RUN_HEALTH_SQL),
    "latest_good_load": (jobs.latest_good_load, feed_history.LATEST_GOOD_LOAD_SQL),
    "portfolio_snapshot": (jobs.portfolio_snapshot, reports.PORTFOLIO_SNAPSHOT_SQL),
    "best_performers": (jobs.best_performers, reports.BEST_PERFORMERS_SQL),
    "worst_performers": (jobs.worst_performers, reports.WORST_PERFORMERS_SQL),
    "current_rsi": (jobs.current_rsi, reports.CURRENT_RSI_SQL),
    "volatility_ranking": (jobs.volatility_ranking, reports.VOLATILITY_RANKING_SQL),
    "country_returns": (jobs.country_returns, reports.COUNTRY_RETURNS_SQL),
    "country_volatility": (jobs.country_volatility, reports.COUNTRY_VOLATILITY_SQL),
    "monthly_country_returns": (jobs.monthly_country_returns,
                                reports.MONTHLY_COUNTRY_RETURNS_SQL),
    "price_vs_average": (jobs.price_vs_average, reports.PRICE_VS_AVERAGE_SQL),
    "signal_change_points": (jobs.signal_change_points, reports.SIGNAL_CHANGE_POINTS_SQL),
    "current_signal_streak": (jobs.current_signal_streak, reports.CURRENT_SIGNAL_STREAK_SQL),
    "latest_per_ticker": (jobs.latest_per_ticker, reports.LATEST_PER_TICKER_SQL),
    "latest_signal_distribution": (jobs.latest_signal_distribution,
                                   reports.LATEST_SIGNAL_DISTRIBUTION_SQL),
    "signal_distribution": (jobs.signal_distribution, reports.SIGNAL_DISTRIBUTION_SQL),
    "rsi_zone_distribution": (jobs.rsi_zone_distribution, reports.RSI_ZONE_DISTRIBUTION_SQL),
    "feature_summary": (jobs.feature_summary, reports.FEATURE_SUMMARY_SQL),
    "preview_features": (jobs.preview_features, reports.PREVIEW_FEATURES_SQL),
    "portfolio_kpis": (jobs.portfolio_kpis, dashboard.PORTFOLIO_KPIS_SQL),
    "ticker_kpis": (jobs.ticker_kpis, dashboard.TICKER_KPIS_SQL),
    "ticker_trends": (jobs.ticker_trends, dashboard.TICKER_TRENDS_SQL),
    "return_histogram": (jobs.return_histogram, dashboard.RETURN_HISTOGRAM_SQL),
    "market_leaders": (jobs.market_leaders, dashboard.MARKET_LEADERS_SQL),
    "ticker_scorecard": (jobs.ticker_scorecard, dashboard.TICKER_SCORECARD_SQL),
    "country_scorecard": (jobs.country_scorecard, dashboard.COUNTRY_SCORECARD_SQL),
    "corporate_actions": (jobs.corporate_actions, quality.CORPORATE_ACTIONS_SQL),
    "exchange_coverage": (jobs.exchange_coverage, quality.EXCHANGE_COVERAGE_SQL),
    "split_basis_breaks": (jobs.split_basis_breaks, quality.SPLIT_BASIS_BREAKS_SQL),
    "sector_returns": (jobs.sector_returns, reports.SECTOR_RETURNS_SQL),
}

ORDERED = {"portfolio_snapshot", "best_performers", "worst_performers", "current_rsi",
           "volatility_ranking", "monthly_country_returns",
           "signal_counts", "price_vs_average", "top_moves", "signal_change_points",
           "latest_signal_distribution", "signal_distribution", "rsi_zone_distribution",
           "preview_features", "ticker_trends"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_oracle_sql(spark, small_source, name):
    job, sql = CASES[name]
    got = testing.spark_rows(job(spark, small_source))
    want = testing.rows_of(testing.duckdb_query(small_source, sql))
    assert testing.compare(got, want, ordered=name in ORDERED) == []
