"""Preparing text and vectors for model training: filters, duplicate removal, matching, packing and sharding."""
