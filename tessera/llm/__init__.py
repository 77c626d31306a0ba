"""Operators that prepare text for language-model training, each a DataFrame-in, DataFrame-out function."""
