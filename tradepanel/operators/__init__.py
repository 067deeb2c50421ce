"""Domain-independent DataFrame operators: joins, reshaping, ordering and similarity."""
