"""Reading landing datasets and reading or writing day-partitioned tables."""
