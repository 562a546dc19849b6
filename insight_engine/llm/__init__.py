"""Preparing text corpora for training: filtering, deduplication, mixing, sharding and storage formats.

Operators take DataFrames and name their columns in arguments; ``corpus_jobs``
applies each to the tables of a data folder.
"""
