"""Preparing text for language models: cleaning, de-duplicating, scoring and encoding documents.

Nothing else in the library imports this subpackage.  Each module holds one operator that
takes a DataFrame of texts; ``queries`` applies them to the tables of a data folder.
"""
