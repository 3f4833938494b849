"""Table schemas, readers and writers."""

from ledgerlens.sources.tables import SCHEMAS, read_table
