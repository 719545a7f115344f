"""Readers and writers: input tables, the vendor export, the Parquet lake, the catalog."""
