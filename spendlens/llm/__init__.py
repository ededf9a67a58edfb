"""Operators that turn raw text into language-model training data: cleaning, deduplication, tokens and layout.

Each operator takes DataFrames and names of columns; ``jobs`` applies the
operators to whole tables.
"""
