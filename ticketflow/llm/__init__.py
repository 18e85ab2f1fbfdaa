"""Preparation of text corpora for language-model training.

Each module holds one operator on Spark DataFrames: a content-addressed web
archive, secret scanning, toxicity scoring, near-duplicate search on vectors
and on texts, benchmark decontamination, surrogates for personal data,
language identification, quality ranking and sequence packing. ``jobs`` runs
each of them over a folder of tables.
"""
