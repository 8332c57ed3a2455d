"""Reusable operators: relational blocks, skew-safe ordered scans, sketches, graphs."""
