"""Structured Streaming jobs that update tables as changes, orders and requests arrive.

Each job is built from a streaming DataFrame and its static inputs, and works with any source.
The `stream_*` functions run the same jobs over a stored table that grows as files are appended.
"""
