"""Reports on input data quality, the vocabulary and the movie catalogue."""
