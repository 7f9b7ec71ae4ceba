"""Text corpus preprocessing for language model training.

Each module implements one DataFrame transformation, and `jobs` runs them against a directory of tables. Nothing else
in the library depends on this subpackage.
"""
