"""Structured Streaming jobs over feeds that land as files.

Every stream reads a landing folder with the feed's declared schema, keeps its
progress and aggregation state in a checkpoint under the shared folder, and commits
each micro-batch exactly once through :class:`ChangeLog`, so a restarted query
neither loses nor repeats rows.
"""
