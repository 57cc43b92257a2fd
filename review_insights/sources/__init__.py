"""Sources and sinks: stored tables, raw JSON lines, delimited files and review tables."""
