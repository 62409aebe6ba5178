"""Sources and sinks: landed trip files, stored landing tables and the layered table store."""

from tripmart.sources.lake import Lake, SchemaConflict, merge_former_columns
from tripmart.sources.landing import (
    Landing,
    align_header,
    landing_from_csv,
    manifest_from_paths,
    read_landing_tables,
    scan_landed_csv,
)

__all__ = ["Lake", "Landing", "SchemaConflict", "align_header", "landing_from_csv", "manifest_from_paths", "merge_former_columns", "read_landing_tables", "scan_landed_csv"]
