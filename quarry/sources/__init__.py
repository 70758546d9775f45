"""Readers and writers for the formats the jobs consume and produce."""
