"""Analytics queries, each implemented as a DataFrame transformation.

Each query has a ``run_<name>(spark, source)`` entry point that reads its tables from a directory.
Deals are aggregated by join key before dimension joins to avoid skew, so even a client with a
third of all deals contributes one row. String comparisons are exact, and nulls form their own group.
"""
