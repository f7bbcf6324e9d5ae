"""DataFrame transformations that select triples and build, split and audit pair datasets."""
