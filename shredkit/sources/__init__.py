"""Line sources and validation."""

from shredkit.sources.lines import (
    line_counts,
    parse_lines,
    read_lines,
    rejected_lines,
    right_documents,
)

__all__ = ["line_counts", "parse_lines", "read_lines", "rejected_lines", "right_documents"]
