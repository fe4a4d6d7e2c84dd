"""Operators that preprocess a text corpus for language model training.

No other Wardstar package imports this one. Unless documented otherwise, operators treat null text
as an empty string, emit one output row per input row, and overwrite any existing column with the
same name as an output column.
"""
