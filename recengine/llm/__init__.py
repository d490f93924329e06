"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames: removing repeated passages,
linking near copies, scoring quality, finding leaked benchmark passages,
counting and writing tokens, mixing sources, and searching vectors.
``queries`` applies them to a folder of tables.
"""
