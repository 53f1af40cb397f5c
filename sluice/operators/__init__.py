"""DataFrame operators: words, running aggregates, redistribution, merges and more."""
