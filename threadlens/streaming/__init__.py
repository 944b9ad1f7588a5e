"""Structured Streaming versions of the hourly jobs.

The feed arrives as files in a folder; a stream reads them with the declared
schema, in arrival order, and keeps its progress in a checkpoint under shared
storage. Event time is the comment's creation time; hourly windows are UTC
hours.
"""
