"""Classifiers that train on aggregated counts and score via a lookup table of feature profiles."""
