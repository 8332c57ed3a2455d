"""Sources and sinks: stored tables, landing files, CSV, JDBC and Parquet stores."""
