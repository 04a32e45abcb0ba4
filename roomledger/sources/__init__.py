"""Declared schemas, table readers and snapshots."""
