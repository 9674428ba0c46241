"""Incrementally update the stored registry and its derived metrics between snapshots."""
