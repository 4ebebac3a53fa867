"""Structured Streaming jobs: message decoding, scoring, count windows and dashboard sinks."""
