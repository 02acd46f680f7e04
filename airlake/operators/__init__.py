"""Table transforms: filters, ordering, joins, aggregates and the business questions."""
