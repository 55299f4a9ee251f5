"""Sources and sinks: staged tables, landing lines, the calendar sheet, Parquet output."""
