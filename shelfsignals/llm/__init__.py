"""Corpus preparation for language-model training: filtering, deduplication, scoring and mixing.

Every module is one operator on DataFrames; ``queries`` applies them to a table folder.
"""
