"""Structured Streaming jobs.

Each job takes a trigger ``interval``. Without one, it processes all available data and stops. With one,
such as "1 second", it returns a long-running query. In both cases it resumes from its checkpoint.
No job uses a watermark, so late rows are never dropped.
"""
