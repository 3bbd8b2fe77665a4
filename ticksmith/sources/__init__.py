"""Sources and sinks: Parquet tables and archives, the bar store, landing
folders, the message bus and JDBC."""
