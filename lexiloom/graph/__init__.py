"""Graph analysis: integrity checks, inference, the is-a hierarchy and connectivity."""
