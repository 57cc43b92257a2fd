"""Operators that turn raw web documents into language-model training data.

Every operator takes a DataFrame and returns one, works on whole texts, and reads
a missing text as an empty one. ``queries`` holds one ready-made job per operator.
Nothing outside this package imports it.
"""
