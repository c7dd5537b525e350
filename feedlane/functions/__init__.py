"""Column expressions shared by the operators.

Every helper returns a ``Column`` built from Spark's built-in functions, so it
runs inside whole-stage code generation and works unchanged on batch and
streaming DataFrames.
"""
