"""DataFrame-to-DataFrame operators: windows, joins, encoders, features, splits, metrics."""
