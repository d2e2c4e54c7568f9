"""Structured Streaming jobs over the tap feed.

Taps arrive as files in a folder. Every sink is exactly-once under restarts: the source's
offsets live in the query checkpoint, and each micro-batch writes only to folders named by
its batch id (overwritten on replay), or upserts whole partitions it recomputes from such
folders. Results therefore do not depend on batch sizes, stops or restarts.
"""
