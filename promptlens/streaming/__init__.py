"""Structured Streaming jobs. Each reads a table folder as a file stream, keeps its progress
in a checkpoint, and writes an exactly-once sink; a stop and restart resumes where it left.
"""
