"""Operators for preparing text corpora: duplicates, language, privacy, tokens, scores."""
