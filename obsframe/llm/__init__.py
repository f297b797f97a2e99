"""Operators that turn raw text into training data: deduplication, scoring, tokenizing and packing."""
