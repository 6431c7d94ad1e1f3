"""Readers and writers: landed tables, raw feed documents, extraction and exports."""
