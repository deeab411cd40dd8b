"""Reading and writing tables: Parquet files, JDBC databases and the metric feed."""
