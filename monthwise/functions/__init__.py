"""Column-level building blocks: calendar arithmetic and row preparation."""
