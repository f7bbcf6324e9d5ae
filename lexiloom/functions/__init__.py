"""Column expressions for text, labels and vectors."""
