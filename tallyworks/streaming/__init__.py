"""Structured Streaming jobs that update tables incrementally as files arrive.

No job uses a watermark, so late data is never dropped. A job's checkpoint and table share one
location, and restarting the job there resumes it without losing or double-counting input.
"""
