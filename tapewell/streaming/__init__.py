"""Structured Streaming jobs that process tapes and reports incrementally as they arrive.

Each job starts and returns a streaming query. Extra keyword arguments are passed to
`DataStreamWriter.trigger`; by default, a job processes all available data and then stops. All jobs can
be stopped and restarted at any time without losing or duplicating rows.
"""
