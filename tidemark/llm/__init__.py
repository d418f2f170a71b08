"""Operators for building language-model training data from document tables.

Each module holds one operator over DataFrames with a general interface;
``jobs`` applies them to stored tables.  Nothing outside this subpackage
imports it.
"""
