"""Structured Streaming jobs that update tables incrementally as files arrive.

Each module has a ``start_...`` function, which accepts any stream of raw rows, and a
``stream_...`` job, which replays a stored table through it. Data can arrive years late, so no
stream uses a watermark, and results do not depend on arrival order or micro-batch boundaries.
"""
