"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames of documents or web pages;
:mod:`candleworks.llm.jobs` applies them to a folder of tables. Nothing outside
this subpackage imports it.
"""
