"""Structured Streaming jobs that incrementally update tables and reports.

Each job stores its checkpoints in its output directory and resumes from them when restarted on the
same directory. Results do not depend on micro-batch boundaries or arrival order.
"""
