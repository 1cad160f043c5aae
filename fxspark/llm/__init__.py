"""Operators for preparing language-model training data: scoring, deduplication,
redaction, mixing, tokenizing, chat formatting and vector search."""
