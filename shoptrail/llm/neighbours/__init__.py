"""Approximate nearest neighbour search using cross-polytope LSH; see `search`."""
