"""Readers and writers."""

from tablewright.sources.tables import (
    read_table,
    read_delimited,
    read_csv,
    read_json_lines,
    write_parquet,
    write_csv,
)
