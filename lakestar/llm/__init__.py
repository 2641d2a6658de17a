"""Preparation of text corpora for model training: deduplication, filtering, tokens and packing.

Every operator takes DataFrames and returns DataFrames.  Document ids are expected to
name one document each; rows that repeat an id count as that document.
"""
