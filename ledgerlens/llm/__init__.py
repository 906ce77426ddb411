"""Preparation of text corpora for training language models: fingerprints,
duplicates, language, quality, licences, mixing, chat formatting and tokens.

Operators take any DataFrame with an id and a text column and return their own
columns; ``queries`` applies them to the tables of a folder.
"""
