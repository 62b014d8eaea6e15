"""Column expressions shared by the operators.

Longer formulas are Spark SQL strings that assume fixed column names. This keeps them close to the
mathematical notation and takes one call to Spark instead of one per arithmetic operator.
"""
