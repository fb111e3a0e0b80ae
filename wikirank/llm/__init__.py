"""Preparing text for language-model training: cleaning, scoring, de-duplicating, mixing."""
