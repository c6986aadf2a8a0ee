"""Preparing text corpora for language-model training: cleaning, linking, scoring and mixing documents."""
