"""Column expressions: cleaning, parsing, masking, classification and reply parsing.

All are built from Spark's own functions, so they run inside generated code.
"""
