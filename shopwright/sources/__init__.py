"""Raw sources and file sinks."""

from shopwright.sources.raw import RAW_TABLES, read_raw, with_position
