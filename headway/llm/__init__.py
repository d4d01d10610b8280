"""Operators that turn raw web and document collections into training text.

Each module holds one operator with its general interface, and a function of
``(spark, tables_root)`` that applies it to a whole stored table.
"""
