"""DataFrame operators: null-safe joins, guarded aggregates, ranks and selections."""
