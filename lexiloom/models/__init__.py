"""Fitted models: the projection, the relation classifiers and the word index."""
