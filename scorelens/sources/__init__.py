"""Sources and sinks: Parquet tables, delimited text, ZIP archives, JDBC and the catalog."""
