"""Operators that turn a crawled document collection into training data for language models."""
