"""Reusable relational steps built from DataFrame operations."""
