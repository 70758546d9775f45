"""Reusable DataFrame operators: relational compositions, updates, graphs, learners."""
