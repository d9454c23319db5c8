"""DataFrame operators: bars, indicators, quality checks and feed history."""
