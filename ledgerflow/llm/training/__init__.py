"""Tokenization, sequence packing and sharding of training data."""
