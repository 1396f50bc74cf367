"""Preparing text corpora for language-model training.

Operators over documents, pages and embeddings: quality rules and classifiers,
deduplication of lines and documents, language-model scoring, source mixing,
tokenisation, URL filtering and vector search.  Each module holds one operator
with its own general interface; ``queries`` applies them to stored tables.
"""
