"""Price models. Spark computes sufficient statistics; only algebra on feature-by-feature matrices runs locally."""
