"""Structured Streaming jobs that watch a directory and incrementally update output tables."""
