"""Prepare language model training data from a table of documents."""
