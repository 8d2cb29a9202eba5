"""DataFrame operators the jobs are built from: ingest, windows, lateness, offsets and user window code."""
