"""Reusable operators that transform DataFrames or fit models without referencing tables by name."""
