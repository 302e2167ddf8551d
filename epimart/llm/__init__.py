"""Operators for training-data pipelines over text corpora, chats, pages and embeddings."""
