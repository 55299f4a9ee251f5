"""Operators that turn web pages and documents into language-model training data.

Each module holds one operator with its own interface and the job that runs it
over a folder of source tables. Nothing else in the library imports this
subpackage.
"""
