"""Batch evaluation of a table of saved searches in a single pass over the plots.

Searches are joined without a broadcast hint. Spark broadcasts them if they are below its
auto-broadcast threshold and shuffles them otherwise; every join has narrow rows on the plot side.
"""
