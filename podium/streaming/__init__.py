"""Structured Streaming jobs: file or Kafka sources, checkpointed sinks, keyed state tables."""
