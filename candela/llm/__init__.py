"""Preparation of text corpora for language-model training.

Operators take a DataFrame with a ``doc_id`` and a ``text`` column (further
columns are ignored) and return a DataFrame keyed by ``doc_id``. Texts are
worked on whole. A null text counts as empty. Words are maximal runs of
characters other than the ASCII blank, tab, line feed, vertical tab, form feed
and carriage return.
"""
