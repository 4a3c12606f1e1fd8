"""Preparation of language-model training data: filters, duplicate removal, packing and formatting."""
