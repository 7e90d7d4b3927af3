"""Reusable relational steps: lookups, staging, latest rows, integrity checks, hierarchies."""
