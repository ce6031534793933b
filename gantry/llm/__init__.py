"""Preparation of text corpora for language-model training.

One module per operator; ``jobs`` applies each of them to the tables of a data
folder. Nothing else in ``gantry`` imports this package.
"""
