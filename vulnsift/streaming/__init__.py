"""Structured Streaming jobs that incrementally update tables as feeds land.

CVE updates and duplicate rows can arrive arbitrarily late, so these jobs use no watermarks. Results are independent
of micro-batch boundaries, arrival order and restarts.
"""
