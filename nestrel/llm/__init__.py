"""Preparing text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames;
:mod:`nestrel.llm.queries` applies them to a folder of input tables.
"""
