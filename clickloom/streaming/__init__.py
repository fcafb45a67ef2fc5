"""Structured Streaming jobs.

Each job owns one directory for its checkpoint and output. When restarted on the same directory, it
resumes without losing or duplicating rows. Watermarks are not used because late data must never be
dropped. State is persisted in tables rather than in executor memory.
"""
