"""Operators that turn a crawled text corpus into training data.

Each module holds one operator on plain DataFrames; ``queries`` applies them
to a data folder with production parameters.
"""
