"""Readers and writers for landed tables, bronze JSON documents and refined Parquet tables."""
