"""Operators that turn a raw document collection into language-model training data.

Each module holds one operator with its own general interface; ``queries`` applies them to
the tables of a data folder. Every operator takes and returns DataFrames and leaves the
caller's rows whole: what it decides about a document it says in columns, and only the
functions named for removing something remove it.
"""
