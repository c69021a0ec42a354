"""Recommenders and embeddings trained on the prepared dataset."""
