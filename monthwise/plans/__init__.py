"""Jobs that combine operators with table writes: staging, features, recovery."""
