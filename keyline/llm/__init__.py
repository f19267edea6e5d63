"""Preparation of text corpora for language-model training.

Operators take and return DataFrames; ``queries`` applies them to a data folder.
"""
