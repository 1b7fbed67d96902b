"""Feed readers and storage for derived tables."""
