"""Column expressions.

Each function takes SQL expressions as text and returns one, ready for ``selectExpr``, ``where`` or ``expr``.
They use built-in functions only. Text reaches the JVM in a single call, where building the scoring formulas
from ``Column`` objects would take thousands.
"""
