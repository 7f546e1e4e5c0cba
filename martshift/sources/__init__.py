"""Data I/O: declared schemas, folders of Parquet tables, shared temporary storage and tables that support upserts."""
