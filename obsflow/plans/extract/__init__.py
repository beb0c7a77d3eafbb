"""Extract date ranges into CSV snapshots: plan requests, fetch text reports and parse them."""
