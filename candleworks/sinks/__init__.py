"""Sinks: the structured table, CSV and JSON Lines copies, the store log, topic and cursor log."""
