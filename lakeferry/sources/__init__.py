"""Data sources: directories of Parquet tables, the Spark catalog and relational databases."""
