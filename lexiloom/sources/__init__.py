"""Readers and writers for dumps, vector files, pair CSV, feature JSON and stored tables."""
