"""Column functions: time parsing and flooring, JSON and CSV codecs, size labels."""
