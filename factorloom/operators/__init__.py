"""General-purpose distributed operators with no stock-specific logic."""
