"""Preparation of text, embedding and web-page corpora for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to a
folder of corpus tables (``documents``, ``labels``, ``embeddings``, ``pages``).
Nothing outside this package imports it.
"""
