"""Preparation of text corpora for language-model training: language,
quality and toxicity scores, personal data and secrets, duplicates,
benchmark overlap, page text and packing into fixed-length sequences."""
