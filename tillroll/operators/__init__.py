"""Table operators: projections, fills, the receipt join, aggregates and per-group rankings."""
