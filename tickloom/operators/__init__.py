"""DataFrame-to-DataFrame operators: bars, indicators, trends, strategies and storage."""
