"""Data sources and sinks: table definitions, the store, dumps, exports and databases."""
