"""Data quality checks for the source feeds, manually maintained lookups and interaction table."""
