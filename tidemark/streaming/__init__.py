"""Structured Streaming jobs that keep tables up to date.

These streams have no event-time watermark, because late rows must never be dropped. Each
micro-batch is applied idempotently, giving exactly-once results on restart from a checkpoint.
"""
