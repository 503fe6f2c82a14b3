"""Reading the raw exports and writing typed tables."""

from dinerlytics.sources.tables import (
    ITEMS_SCHEMA,
    POS_SCHEMA,
    RESERVATIONS_SCHEMA,
    read_csv,
    read_csv_table,
    read_raw,
    typed_items,
    typed_pos,
    typed_reservations,
    write_table,
)

__all__ = [
    "ITEMS_SCHEMA",
    "POS_SCHEMA",
    "RESERVATIONS_SCHEMA",
    "read_csv",
    "read_csv_table",
    "read_raw",
    "typed_items",
    "typed_pos",
    "typed_reservations",
    "write_table",
]
