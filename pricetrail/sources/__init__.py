"""Readers and writers: Parquet tables, raw JSON batches, CSV lists, shop pages, rates and JDBC."""
