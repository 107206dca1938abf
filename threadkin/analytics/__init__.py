"""Iterative and approximate algorithms on the co-comment graph and on reply trees."""
