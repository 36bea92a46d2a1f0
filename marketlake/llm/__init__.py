"""Preparing text corpora for language-model training: cleaning, deduplication, scoring,
mixing and packing of document tables.

Each module holds one operator that takes DataFrames and returns DataFrames; `queries`
applies them to the tables of one source folder. Nothing outside this package uses it.
"""
