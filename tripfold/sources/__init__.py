"""Sources and sinks: named tables, Parquet files, CSV and Excel folders."""
