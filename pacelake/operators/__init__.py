"""DataFrame operators: projections, filters, series changes, aggregates and shares."""
