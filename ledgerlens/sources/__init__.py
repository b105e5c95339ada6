"""Readers and writers: Parquet tables, workbooks, CSV, dimension documents, id maps."""
