"""Sources and sinks: typed feeds, CSV exports, incremental loads and versioned storage."""
