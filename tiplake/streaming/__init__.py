"""Structured Streaming jobs: raw-trip ingest, error alarm, landing monitor
and request scoring.  Each keeps its progress in a checkpoint folder, so a
stopped job resumes where it left off; each has a batch twin that gives the
same final result."""
