"""Structured Streaming: keep the tables current as pull files land."""
