"""DataFrame-to-DataFrame operators: windows, contract checks, splits, metrics."""
