"""Operators that turn collected documents and conversations into training data for language models."""
