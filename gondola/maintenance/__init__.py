"""Maintenance jobs for what insert-only loads miss: late-arriving rows, stale dimension members and incorrect keys."""
