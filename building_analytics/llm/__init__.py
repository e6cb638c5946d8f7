"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames: duplicates, packing, secrets,
page text, url rules, language, vector search and tokenising. ``jobs`` applies
them to a folder of tables.
"""
