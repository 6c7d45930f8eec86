"""Operators that prepare text, web pages and vectors for training language models.

Each module holds one operator in a general form that takes DataFrames, and a ``run_<name>(spark, data_dir)`` form
that applies it to the tables of a folder. ``staging``, ``running`` and ``components`` are shared building blocks.
"""
