"""Deterministic random values, samples and synthetic tables for staging environments."""
