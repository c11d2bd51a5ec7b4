"""Structured Streaming jobs: the same operators, kept current from a stream with checkpoints."""
