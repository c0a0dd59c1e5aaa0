"""Operators that prepare web text for language-model training: filtering, deduplication, mixing, tokens."""
