"""Structured Streaming jobs over landing folders of transfer and log files.

Every stream keeps a checkpoint, so a stopped job resumes where it left off
and a micro-batch replayed after a failure rewrites exactly what it wrote
before.  ``trigger(availableNow=True)`` drains what has landed and stops,
which suits scheduled runs; the same queries run continuously with a
processing-time trigger.
"""
