"""Corpus preparation for language models: secrets, toxicity, duplicates,
tokens, quality, source mixing, URLs and page text. Nothing else in the
library imports this package."""
