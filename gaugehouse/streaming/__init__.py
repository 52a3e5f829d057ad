"""Streaming reports that are updated incrementally as files arrive.

These reports accept arbitrarily late data, so none uses a watermark. Each stores its tables and its streaming checkpoint
under one location, and resumes from there after a restart without losing or double-counting rows.
"""
