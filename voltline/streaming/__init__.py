"""Structured Streaming jobs: file streams in, checkpointed tables out."""
