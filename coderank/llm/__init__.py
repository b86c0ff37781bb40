"""Operators that prepare text for training language models.

Each module holds one operator with its own parameters, and one job of the form
``job(spark, tables_dir) -> DataFrame`` that applies it to a whole table.
"""
