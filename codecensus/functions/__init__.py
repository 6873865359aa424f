"""Column expressions shared by the jobs: decoders, path parts and dates.

Each function returns a ``Column`` built from Spark's own functions, so the
work stays inside whole-stage code generation.
"""
