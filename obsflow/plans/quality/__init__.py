"""Data quality audits and cleaning for land and marine observations."""
