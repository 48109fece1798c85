"""Revisions to monthly counts: upserts, version history and point-in-time queries."""
