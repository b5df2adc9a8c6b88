"""Structured Streaming: watermarks, checkpointed query runners, keyed serving tables, replay."""
