"""Operators that prepare text for training language models.

Each module holds one operator as functions of DataFrames and a thin
``run_<name>(spark, source_dir)`` runner over the stored tables. Nothing else
in the library depends on this subpackage.
"""
