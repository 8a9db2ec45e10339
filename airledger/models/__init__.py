"""Machine learning models. Each is evaluated on held-out data and logs its metrics."""
