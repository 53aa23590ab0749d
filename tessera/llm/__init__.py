"""Operators that prepare training text: sharding, duplicates, leaks, personal data,
language, quality, page text, chat formatting and tokens."""
