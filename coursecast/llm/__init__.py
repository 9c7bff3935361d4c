"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with its own general interface; ``queries`` applies
them to the tables of a folder. Nothing outside this package imports it.
"""
