"""DataFrame-to-DataFrame computations: features, aggregates and reports."""
