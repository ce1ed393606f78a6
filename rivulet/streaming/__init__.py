"""Stream sinks, bounded runs and per-batch progress reports."""
