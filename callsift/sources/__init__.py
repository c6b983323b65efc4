"""Sources and sinks: Parquet tables, versioned stored tables, JSON Lines exports, JSON and CSV files."""
