"""Text corpus preprocessing for language model training.

Each operator takes DataFrames and returns a DataFrame. ``jobs`` applies them to the tables in a
data directory. Nothing else in the library depends on this package.

All operators handle edge cases consistently: null text is treated as empty, texts are processed
in full, and an empty table produces an empty result. Extra columns are passed through or ignored,
as documented by each operator. Output columns replace input columns with the same name.
"""
