"""Structured Streaming jobs.

Each domain provides a function that connects any streaming DataFrame to its sinks, leaving the
trigger to the caller, and a job that replays a raw input through it and returns the final result.
"""
