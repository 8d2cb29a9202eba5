"""Structured Streaming forms of the jobs: landing, watermarked windows, late records and wall-clock windows."""
