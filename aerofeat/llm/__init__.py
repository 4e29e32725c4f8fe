"""Operators that prepare web-scale text for language-model training.

Each module holds one operator with its own interface; ``jobs`` applies them to
the tables of an input folder.  Nothing outside this subpackage imports it.
"""
