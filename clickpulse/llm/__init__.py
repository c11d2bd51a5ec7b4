"""Operators that turn crawled text and vectors into language-model training data.

Each module holds one operator on DataFrames; :mod:`clickpulse.llm.queries`
applies them to a folder of tables.
"""
