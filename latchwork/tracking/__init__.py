"""Ingest clicks and battery checks and attribute them to reminders."""
