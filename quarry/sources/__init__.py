"""Readers of landed inputs (with declared schemas) and table sinks."""

from quarry.sources.landed import SCHEMAS, input_version, read_landed
from quarry.sources.sinks import read_table, row_counts, write_full_refresh

__all__ = ["SCHEMAS", "input_version", "read_landed", "read_table", "row_counts", "write_full_refresh"]
