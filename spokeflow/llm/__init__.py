"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Unless documented otherwise, each operator
preserves all input rows and adds its output columns, overwriting input columns with the same name.
"""
