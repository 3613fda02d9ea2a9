"""DataFrame transformations for the index: cleaning, valuation, aggregation, ranking and profiling."""
