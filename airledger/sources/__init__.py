"""Readers and writers for input tables, stored results and user-facing CSV layouts."""
