"""Ownership graph integrity checks and structural analysis beyond the inventory's two-hop traversal."""
