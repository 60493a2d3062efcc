"""Structured Streaming jobs: staging arriving as files, kept current in reports and the warehouse."""
