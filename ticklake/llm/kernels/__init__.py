"""NumPy and Arrow helpers for the work inside one task."""
