"""Data sources and sinks: the weather API, files, stored tables and the catalog."""
