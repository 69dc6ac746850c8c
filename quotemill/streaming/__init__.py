"""Structured Streaming jobs.

Each job resumes from its checkpoint in the lake, and its result doesn't depend on micro-batch boundaries. None uses a
watermark, because late quotes must never be dropped. With a trigger interval, such as "1 minute", a job keeps running;
without one, it processes the available data and stops.
"""
