"""DataFrame operators: parsing, aggregation, joins, routing, windows, sketches, graphs."""
