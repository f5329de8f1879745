"""Column expressions shared by batch and streaming jobs.

Every function here returns a ``Column`` built from Spark built-ins, so the
rules run inside whole-stage code generation and push down where they can.
"""
