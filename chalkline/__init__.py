"""Baseball analytics on Spark: from the raw pitch feed to graded bets on game totals."""

__version__ = "0.1.0"
