"""Readers and writers for tables, message logs and the shared work store."""
