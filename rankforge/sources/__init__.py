"""Readers and writers."""

from rankforge.sources.tables import read_table, catalog_entries, catalog_typed_scan, feature_columns
from rankforge.sources.paths import work_dir

__all__ = [
    "read_table",
    "catalog_entries",
    "catalog_typed_scan",
    "feature_columns",
    "work_dir",
]
