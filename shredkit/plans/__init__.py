"""Shape discovery and table-family planning."""
