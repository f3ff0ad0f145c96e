"""Data sources and sinks: tables, input folders and scratch storage."""
