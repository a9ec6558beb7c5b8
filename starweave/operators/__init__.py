"""Distributed operators that take DataFrames and return DataFrames or models."""
