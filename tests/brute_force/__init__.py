"""Pure-Python reference implementations of every rule, run one document at a time and independent of the library.

Each function takes a `DataFolder` and returns the expected rows, as tuples, for the job of the same name.
"""
