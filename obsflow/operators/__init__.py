"""DataFrame operators not built into Spark, designed to give exact results under heavy key skew."""
