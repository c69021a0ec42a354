"""Algorithms over the user-item graph and the item co-occurrence graphs."""
