"""Preparation of text corpora for training language models: quality rules, near-duplicate and
passage de-duplication, benchmark decontamination, secrets and personal data, source mixing,
chat formatting, token files and web archives.

Each module holds one operator over DataFrames. ``reports`` applies them to a folder of tables.
"""
