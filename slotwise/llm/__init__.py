"""Text preprocessing for LLM training, from web archives to a mixed, tokenized corpus.

Operators take and return DataFrames or columns. ``jobs`` runs them on a directory of input tables.
"""
