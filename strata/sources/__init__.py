"""Reading raw tables and delivered files, and keeping the warehouse's tables."""

from strata.sources.delivery import (
    LINES_SCHEMA,
    accepted_rows,
    file_lines,
    read_delivery_files,
    rejected_lines,
    type_lines,
    typed_file,
)
from strata.sources.tables import Warehouse, read_table

__all__ = [
    "LINES_SCHEMA",
    "Warehouse",
    "accepted_rows",
    "file_lines",
    "read_delivery_files",
    "read_table",
    "rejected_lines",
    "type_lines",
    "typed_file",
]
