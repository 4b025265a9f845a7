"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents: personal data, quality
and toxicity scores, quality rules, exact and near duplicates, repeated
passages, mixing of sources, sharding and tokenising.  ``queries`` applies them
to the ``documents`` table of a data folder.
"""
