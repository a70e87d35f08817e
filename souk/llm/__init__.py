"""Preparing documents as training data for language models."""
