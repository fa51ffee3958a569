"""Table schemas, readers and writers."""

from .tables import COMPLAINT_COLUMNS, SCHEMAS, Tables, read_table, table_path
from .storage import (
    append_rows,
    checkpoint_dir,
    clone_table,
    cut_lineage,
    output_path,
    publish_view,
    rebuild_table,
    table_root,
)
from .files import export_csv, load_csv, read_export, stamped_name, write_csv

__all__ = [
    "COMPLAINT_COLUMNS",
    "SCHEMAS",
    "Tables",
    "read_table",
    "table_path",
    "append_rows",
    "checkpoint_dir",
    "clone_table",
    "cut_lineage",
    "output_path",
    "publish_view",
    "rebuild_table",
    "table_root",
    "export_csv",
    "load_csv",
    "read_export",
    "stamped_name",
    "write_csv",
]
