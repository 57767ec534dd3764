"""Models trained on plot text: genres, release years, topics, clusters and similarity.

The supervised models are Parquet tables keyed by word. They are trained by aggregation and applied
with a join, so the vocabulary does not need to fit in a single machine's memory.
"""
