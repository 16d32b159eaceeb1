"""Structured Streaming: replaying stored tables as streams, running stateful
queries with checkpoints, and idempotent keyed sinks."""
