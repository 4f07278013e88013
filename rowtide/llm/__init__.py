"""Operators that turn a text corpus into training data.

Every operator takes DataFrames and returns a DataFrame; ``queries`` holds the
jobs that apply them to the tables of a folder.
"""
