"""Streaming jobs that incrementally update tables as source files arrive.

None of them uses a watermark: results are amended months later, so late data must not be dropped.
A job restarted with the same output folder resumes from its checkpoint.
"""
