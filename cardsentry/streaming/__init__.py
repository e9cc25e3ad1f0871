"""Structured Streaming forms of the detection job: feed sources, stateful rules, sinks."""
