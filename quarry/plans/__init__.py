"""End-to-end jobs, one module per subject area."""
