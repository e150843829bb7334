"""Structured Streaming jobs that keep warehouse tables up to date from the feeds.

The feeds have at-least-once, unordered delivery, and late-arriving rows must not be dropped. Each
micro-batch is therefore merged into the stored tables in an idempotent, order-independent way.
"""
