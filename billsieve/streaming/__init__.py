"""Structured Streaming jobs over the two inboxes.

Late deliveries are always accepted, so there are no watermarks. Every sink is idempotent when a micro-batch is
replayed, which makes it safe to restart from the checkpoint.
"""
