"""Scalar expression builders.

These functions take and return Spark SQL strings, so they can be used in `where`, in aggregates and in the lambdas
of higher-order functions, and each expression is sent to the JVM in a single call.
"""
