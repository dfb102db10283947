"""Table sources and sinks: declared schemas, checked scans, layered writes."""

from cartwheel.sources.tables import (
    RAW_SCHEMAS,
    read_raw,
    read_raw_tables,
    write_table,
    append_snapshot,
    publish_table,
)
from cartwheel.sources.versions import read_table
