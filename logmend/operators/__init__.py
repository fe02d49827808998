"""DataFrame-to-DataFrame operators: routing, pairing, loading, windows,
patterns and reconciliation."""
