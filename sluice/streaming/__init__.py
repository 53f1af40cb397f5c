"""Streaming: per-key running state that emits one row per input, and the stream jobs."""
