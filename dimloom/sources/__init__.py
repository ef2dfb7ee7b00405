"""Reading landing tables and writing warehouse tables."""

from dimloom.sources.landing import LANDING_SCHEMAS, landing_tables, read_landing, conform, literal_table
from dimloom.sources.sinks import write_table, write_version

__all__ = ["LANDING_SCHEMAS", "landing_tables", "read_landing", "conform", "literal_table",
           "write_table", "write_version"]
