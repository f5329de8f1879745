"""Readers and writers: batch and streaming table access, broker messages and
the sinks the streaming jobs write to."""
