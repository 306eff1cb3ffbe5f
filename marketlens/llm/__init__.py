"""Preparing text, embeddings and conversations for training language models.

Each module holds one operator with its own general interface; ``queries`` applies them to whole tables.
"""
