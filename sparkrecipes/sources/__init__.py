"""Readers and writers: named tables, text lines, validated file ingest."""
