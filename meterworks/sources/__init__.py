"""Readers and writers: named tables, plug CSV, run logs, the store and the message log."""
