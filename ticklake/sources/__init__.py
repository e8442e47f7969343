"""Readers and writers for input tables, topics, lake layers and shared scratch storage."""
