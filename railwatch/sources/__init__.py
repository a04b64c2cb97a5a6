"""Data sources and sinks: topics, tables, exports and the shared working directory."""
