"""Operators that prepare text for training language models.

Each module holds one operator with its jobs over the tables ``documents``, ``pages``,
``benchmark`` and ``labels``. A null text counts as an empty one everywhere.
"""
