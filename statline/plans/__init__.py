"""Jobs composed from operators: transform, extract, load, analytics, audits and models.

Each module's job functions take ``(spark, source_dir)``, where ``source_dir`` holds the raw
tables as ``<name>.parquet``, and return a DataFrame.
"""
