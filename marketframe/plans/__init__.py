"""Plans: warehouse load, daily refresh, upsert, reports and dashboard data."""
