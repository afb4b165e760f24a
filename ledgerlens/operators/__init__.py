"""DataFrame operators: filters, joins, aggregates, windows, detectors and alerting."""
