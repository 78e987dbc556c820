"""Preparation of text corpora for training language models, as Spark jobs.

Every module holds one operator over DataFrames; ``queries`` applies them to a
folder of tables.
"""
