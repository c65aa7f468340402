"""Fantasy football analytics on Spark: scoring, projections, draft analysis and lineup backtests."""

__version__ = "0.1.0"
