"""Transaction risk scoring on Spark: validation, rebalancing, boosted trees,
batch and stream scoring, and analytics over stored predictions."""
