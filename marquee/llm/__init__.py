"""Operators that prepare text corpora for training language models.

Each module holds one operator; :mod:`marquee.llm.jobs` applies them to stored tables.
"""
