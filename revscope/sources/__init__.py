"""Sources and sinks: raw line scans, stored tables, CSV export."""

from revscope.sources.csv_export import export_csv, read_csv_export
from revscope.sources.lines import read_lines, table_path
from revscope.sources.tables import TableExistsError, create_table, read_appended, read_table, versions, write_version

__all__ = [
    "export_csv", "read_csv_export", "read_lines", "table_path",
    "TableExistsError", "create_table", "read_appended", "read_table", "versions", "write_version",
]
