"""Preparing text corpora for language models: cleaning, scoring, counting and tokenizing.

Each module holds one operator over DataFrames and the report that applies it
to a folder of tables. ``arrays`` has the word arrays that several of them share.
"""
