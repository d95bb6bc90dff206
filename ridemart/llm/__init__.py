"""Preparing text for language-model training: identification, filtering, duplicates, encoding.

Each module holds one operator as functions over DataFrames or columns, together with the job
that applies it to a folder of tables.  Nothing outside this subpackage imports it.
"""
