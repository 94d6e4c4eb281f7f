"""Batch jobs that persist their output. An interrupted job leaves the previous table version readable."""
