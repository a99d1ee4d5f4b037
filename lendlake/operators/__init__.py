"""DataFrame operators not built into Spark: ordered scans, monthly panels, waterfalls and graph algorithms."""
