"""Readers and writers: CSV, Parquet, SQL views, ZIP archives and target table stores."""
