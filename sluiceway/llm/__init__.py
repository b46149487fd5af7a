"""Operators that turn documents and embeddings into training data for language models."""
