"""Data I/O: table schemas, the table store, CSV ingestion and export, and SQL access."""
