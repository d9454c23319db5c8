"""Readers and writers: landed tables, exports and the provider fan-out."""
