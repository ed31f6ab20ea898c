"""Preparation of text corpora for language-model training.

Every module holds one operator on Spark DataFrames; ``queries`` applies them to
whole tables.  Nothing else in the package imports this subpackage.
"""
