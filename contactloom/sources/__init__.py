"""Source table readers, and table storage with atomic commits so that a failed run cannot corrupt a table."""
