"""Preparing text, pages and conversations for language-model training."""
