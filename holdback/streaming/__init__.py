"""Structured Streaming jobs that update reports incrementally.

Each job is a :class:`~holdback.streaming.base.StreamJob`: ``start`` it on a stream and ``read``
its result at any time. No job uses a watermark, because late ledger lines must never be dropped.
"""
