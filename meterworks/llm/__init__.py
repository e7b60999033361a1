"""Preparation of text, web pages and embeddings for language-model training."""
