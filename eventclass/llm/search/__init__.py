"""Nearest-neighbour search over embeddings, by inner product."""
