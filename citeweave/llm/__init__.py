"""Operators that prepare text corpora for language-model training.

Each module holds one operator that works on any DataFrame and names the columns
it reads; `queries` applies them to the tables of a folder.
"""
