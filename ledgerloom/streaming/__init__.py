"""Streaming jobs that incrementally update tables from live feeds.

Bank transactions and model replies can arrive weeks late and must still be processed, so these jobs use no watermarks.
Results are independent of arrival order, batch boundaries and restarts.
"""
