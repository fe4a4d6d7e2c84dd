"""Structured Streaming jobs that incrementally update stored tables as new files arrive.

Claims and corrections can arrive more than a year late, so no stream sets a watermark or drops late
data. Each job takes a ``Schedule`` and returns the started query.
"""
