"""The friend graph built from the raw friend lists."""
