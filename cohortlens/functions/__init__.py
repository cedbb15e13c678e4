"""Column expressions shared by the operators: lenient parsing, rounding, text.

All of them are native Spark expressions, so they stay inside whole-stage
code generation and can be used inside higher-order functions.
"""
