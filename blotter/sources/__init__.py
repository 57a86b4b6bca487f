"""Readers and writers for raw inputs and stored tables."""

from blotter.sources.files import (
    read_csv,
    read_lines,
    read_table,
    table_path,
    write_csv,
    write_table,
)
from blotter.sources.raw import (
    RAW_TABLES,
    raw_census,
    raw_code_lines,
    raw_income,
    raw_incidents,
    raw_stations,
    raw_table,
)
from blotter.sources.workspace import work_dir

__all__ = [
    "RAW_TABLES",
    "raw_census",
    "raw_code_lines",
    "raw_income",
    "raw_incidents",
    "raw_stations",
    "raw_table",
    "read_csv",
    "read_lines",
    "read_table",
    "table_path",
    "work_dir",
    "write_csv",
    "write_table",
]
