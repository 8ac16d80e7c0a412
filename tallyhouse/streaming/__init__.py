"""Incremental updates to warehouse tables with Structured Streaming.

No stream has a watermark: sales can arrive many months late and none may be dropped. Each stream keeps
its state in its target tables, which commit each micro-batch's name atomically with its data.
"""
