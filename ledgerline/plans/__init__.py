"""Stateful jobs: the versioned table store, export ingest, worklists and snapshots."""
