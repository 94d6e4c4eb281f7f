"""Structured Streaming jobs over file sources.

Rows can arrive weeks late and must still be processed, so no job uses a watermark. Each job's final result
is independent of arrival order and batch boundaries, and restarts neither lose nor duplicate rows.
"""
