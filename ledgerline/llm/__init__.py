"""Operators that turn raw documents, web pages and embeddings into language-model training data."""
