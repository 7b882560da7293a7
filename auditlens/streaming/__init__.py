"""Streaming jobs: run counts, per-day top calls and statements, and report pages."""
