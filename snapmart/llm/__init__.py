"""Operators that clean, score and pack text corpora for language-model training."""
