"""Preparation of text corpora for training language models.

Each module holds one operator on a documents-like DataFrame; ``queries`` has
the jobs that apply them to whole tables, and ``corpus_pipeline.py`` at the top
of the repository chains five of them.  Nothing else in the library imports
this package.
"""
