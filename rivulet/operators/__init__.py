"""Operators: event-time windows, windowed deduplication, joins, sessions and sketches."""
