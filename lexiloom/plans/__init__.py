"""End-to-end batch jobs, from input paths to output directories."""
