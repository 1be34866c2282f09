"""Sources and sinks: stored tables, landed feed files, raw history and marts."""

from hirescope.sources.tables import (
    read_feed_lines,
    read_landed_responses,
    read_raw_postings,
    read_raw_skills,
    read_search_profiles,
    read_table,
    read_text_files,
    spread,
)

__all__ = [
    "read_feed_lines",
    "read_landed_responses",
    "read_raw_postings",
    "read_raw_skills",
    "read_search_profiles",
    "read_table",
    "read_text_files",
    "spread",
]
