"""Cluster execution utilities: shared storage, snapshots, skew-aware joins and concurrent jobs."""
