"""Every job on the odd tables: NULLs, repeated rows, repeated keys and
tickers stamped with several company names."""

import os

import pytest

from marketframe import jobs

# jobs whose load is refused on these tables: a ticker carries two names
REFUSED = {"load_stock_prices", "build_stock_metadata", "verify_load",
           "publish_dashboard_datasets"}

#: Columns that no two rows of a job's result share.
KEYS = {name: ["ticker"] for name in (
    "portfolio_snapshot", "best_performers", "worst_performers", "current_rsi", "volatility_ranking",
    "price_vs_average", "ticker_scorecard", "latest_per_ticker", "ticker_coverage", "stale_tickers")} | {
    "country_scorecard": ["country"], "country_returns": ["country"], "country_volatility": ["country"],
    "country_rsi_zones": ["country", "rsi_zone"], "monthly_country_returns": ["country", "month"],
    "signal_counts": ["ticker", "signal"], "extract_raw_bars": ["ticker", "date"],
    "upsert_feed_runs": ["ticker", "date"], "stream_latest_bars": ["ticker", "date"],
    "published_signals": ["ticker", "date"], "update_features": ["ticker", "date"], "exponential_indicators": ["ticker", "date"],
    "quarantine_bad_ticks": ["ticker", "date"], "settle_company_names": ["ticker"], "country_index": ["country", "date"],
    "sector_peers": ["ticker", "peer_rank"], "volatility_regimes": ["ticker", "from_date"], "forecast_volatility": ["ticker"],
    "trace_feed_rows": ["extracted_at", "outcome"], "stream_silent_tickers": ["ticker", "silent_since"],
    "backtest_signals": ["ticker"], "market_risk": ["ticker"], "refetch_plan": ["ticker", "from_date"],
    "adjust_price_basis": ["ticker", "date"], "export_features": ["ticker", "date"],
    "bar_history": ["ticker", "date", "valid_from"],
    "stream_run_quality": ["extracted_at"], "refresh_lag": ["extracted_at"]}

NAMES = [
    "published_signals", "update_features", "exponential_indicators", "quarantine_bad_ticks", "settle_company_names", "country_index",
    "sector_peers", "volatility_regimes", "forecast_volatility", "trace_feed_rows", "stream_silent_tickers",
    "bar_history", "refresh_lag", "refetch_plan", "adjust_price_basis", "backtest_signals", "market_risk", "export_features",
    "extract_raw_bars", "compute_features", "constraint_violations", "upsert_feed_runs",
    "stream_latest_bars", "stream_run_quality", "input_check", "invalid_closes", "null_profile",
    "duplicate_keys", "thin_series", "unknown_tickers", "company_name_mismatches",
    "ticker_coverage", "dataset_summary", "stale_tickers", "late_arrivals", "price_revisions",
    "fetch_failures", "ingest_summary", "catch_up_runs", "run_health", "latest_good_load",
    "portfolio_snapshot", "country_returns", "price_vs_average", "top_moves",
    "signal_change_points", "current_signal_streak", "feature_summary",
    "approx_return_quantiles", "portfolio_kpis", "ticker_kpis", "return_histogram",
    "market_leaders", "ticker_scorecard", "country_scorecard", "corporate_actions",
    "exchange_coverage", "run_daily_refresh",
]


@pytest.fixture(scope="module")
def odd_source(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.mark.parametrize("name", NAMES)
def test_job_runs_on_odd_tables(spark, odd_source, name):
    rows = getattr(jobs, name)(spark, odd_source).cache()
    key = KEYS.get(name)
    if key:
        assert rows.count() == rows.select(*key).distinct().count() > 0
    else:
        rows.collect()


@pytest.mark.parametrize("name", sorted(REFUSED))
def test_refused_loads_say_why(spark, odd_source, name):
    with pytest.raises(RuntimeError, match="duplicate_metadata_ticker"):
        getattr(jobs, name)(spark, odd_source)


def test_refresh_on_odd_tables_is_an_audited_load_failure(spark, odd_source):
    row = jobs.run_daily_refresh(spark, odd_source).first()
    assert (row.status, row.failed_phase, row.rows_loaded) == ("FAILED", "load", 0)


def test_constraints_report_the_two_name_tickers(spark, odd_source):
    rows = {r.check_name: r for r in jobs.constraint_violations(spark, odd_source).collect()}
    assert rows["duplicate_metadata_ticker"].fatal
    assert not rows["null_close"].fatal and not rows["duplicate_price_key"].fatal
