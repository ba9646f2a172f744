"""Operators for preparing text, pages, vectors and conversations as training data."""
