"""Spark jobs that turn a lexical graph and word vectors into relation datasets and classifiers."""

__version__ = "0.1.0"
