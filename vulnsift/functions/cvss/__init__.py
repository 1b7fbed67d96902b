"""FIRST's CVSS v2, v3.x and v4.0 standards implemented as Spark expressions.

Scores are kept as integer tenths until the final step, since floating-point error shifts some temporal scores by 0.1.
"""
