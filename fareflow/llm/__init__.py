"""Preparation of text, pages and vectors for training language models.

Each module holds one operator on ordinary DataFrames; ``jobs`` applies them
to whole tables and derives compact result columns from their outputs.
"""
