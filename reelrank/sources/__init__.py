"""Readers and writers: raw exports, layer tables and the vector table."""
