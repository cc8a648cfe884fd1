"""DataFrame-in, DataFrame-out operators that do not read or write user tables."""
