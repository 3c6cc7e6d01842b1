"""Sources: declared-schema scans of the ride tables and the receipt CSV export."""

from farewise.sources.tables import (
    MissingInputError,
    RideTables,
    load_catalog_tables,
    load_tables,
    read_catalog_table,
    read_table,
    read_table_stream,
    table_inventory,
)

__all__ = ["MissingInputError", "RideTables", "load_catalog_tables", "load_tables", "read_catalog_table", "read_table", "read_table_stream", "table_inventory"]
