"""Structured Streaming jobs. Each processes all available files, stops, and returns its table's current state.

Corrections can arrive months late and must not be dropped, so a watermark cannot bound the state store. Unbounded
state is kept in stored tables instead, and each micro-batch appends only its changes. Every table records its last
committed batch ID, which keeps writes idempotent when Spark replays a batch after a restart.
"""
