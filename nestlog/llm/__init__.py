"""Operators that prepare text for training language models.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to a folder of tables. ``text``, ``graph`` and ``lineage`` hold
what several operators share.
"""
