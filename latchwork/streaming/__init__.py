"""Streaming queries that incrementally update a store's tables.

Device events can arrive days late and must not be dropped, so no stream uses a watermark. Each micro-batch is committed
atomically with its batch id, making results independent of batch boundaries, arrival order and restarts.
"""
