"""Readers and writers: revenue files, warehouse tables, exports, model tables."""
