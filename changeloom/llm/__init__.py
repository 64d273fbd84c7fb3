"""Preparation of text corpora for training language models.

One module per operator. Each takes and returns DataFrames; ``jobs`` applies
them to whole tables. Words are runs of characters other than ASCII white space.
"""
