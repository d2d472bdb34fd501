"""Preparation of text corpora for language-model training.

Operators take and return DataFrames; :mod:`offerlens.llm.jobs` applies each to
the tables of a folder.
"""
