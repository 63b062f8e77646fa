"""Structured Streaming versions of the loads and metrics, with checkpointed progress."""
