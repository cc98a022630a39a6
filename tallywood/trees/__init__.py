"""Exact classification trees (CART; Breiman, Friedman, Olshen and Stone, 1984).

MLlib's trees bin their thresholds, are limited to depth 30, reject zero-gain splits and support
neither a leaf limit nor pruning, so this package builds trees from DataFrame aggregations instead.
"""
