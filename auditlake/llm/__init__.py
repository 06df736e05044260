"""Preparation of language-model training data: duplicates, packing, quality, licences, languages, archives."""
