"""Data quality checks for feeds and loaded tables: constraints, audits, profiling and quarantine."""
