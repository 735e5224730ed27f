"""Jobs that update stored tables incrementally, one delivery at a time, without a full rebuild.

Each table supports one writer at a time. Interrupted jobs are safe to rerun.
"""

NAMESPACE = "incremental"
