"""Domain-independent DataFrame operators for ordering, hierarchies, joins, graphs and quantiles."""
