"""Reports on the feeds, the lake, the warehouse and the audit history."""
