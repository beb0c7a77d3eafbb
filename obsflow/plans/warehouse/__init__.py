"""Warehouse jobs: typed loads of staged files, marts, incremental merges and SQL access."""
