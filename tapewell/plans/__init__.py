"""What is computed, as functions from DataFrames to DataFrames.

Nothing here names a path or writes an output. A plan that iterates, samples for hot keys or uses a
result twice runs jobs while it is built, and may stage rows in scratch space.
"""
