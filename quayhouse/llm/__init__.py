"""Operators that prepare a text corpus for training language models. No other part of the library depends on them.

See README.md in this directory for descriptions and usage.
"""
