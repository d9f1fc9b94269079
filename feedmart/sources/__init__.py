"""Data sources and sinks: feeds, folders, the table store and databases."""
