"""Structured Streaming jobs.

Each ``start_*`` function takes streaming DataFrames and a lake and returns the queries it
started. The queries checkpoint to the lake and resume from their checkpoints on restart.
"""
