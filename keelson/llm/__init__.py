"""Operators for preparing language-model training data: web captures, near duplicates,
licences, personal data, toxicity, quality, benchmark leaks, token counts and packing."""
