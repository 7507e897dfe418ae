"""Readers of tables, raw feeds and partition manifests, and table writers."""
