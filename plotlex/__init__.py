"""Word counts, indexes, search and cast analytics for film plot corpora, on Apache Spark."""

__version__ = "0.1.0"
