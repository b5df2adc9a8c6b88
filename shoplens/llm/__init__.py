"""Preparation of text corpora for language-model training: de-duplication, tokens, packing, language."""
