"""Readers and writers for tables, CSV files, marts, documents and scratch storage."""
