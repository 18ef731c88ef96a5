"""Shuttle market data: table schemas, cleaning rules and the joins that produce training data."""
