"""Batch jobs that read and write a lake or a topic."""
