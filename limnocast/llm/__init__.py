"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator: a function from DataFrames to a DataFrame.
``jobs`` applies them to the tables of a folder with production parameters.
"""
