"""DataFrame transformations.

Operators do not read paths or write tables. Some checkpoint an intermediate result, so calling them triggers jobs.
"""
