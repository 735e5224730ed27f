"""Data sources and sinks: feeds, staging tables and the table store."""
