"""Operators for preparing the text of language-model training corpora."""
