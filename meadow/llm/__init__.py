"""Preparing text corpora for training language models.

Each module holds one operator on DataFrames of documents or chat turns;
``jobs`` runs them over a folder of tables. Nothing outside this subpackage
imports it.
"""
