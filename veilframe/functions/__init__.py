"""Column-to-column functions for use in both batch and streaming queries."""
