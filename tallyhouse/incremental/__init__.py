"""Incremental table updates that give the same result as a full rebuild at lower cost.

Each table commits the ids of its applied load batches atomically with their data. Jobs process only
pending batches, so they are idempotent.
"""
