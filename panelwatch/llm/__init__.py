"""Prepare a text corpus for training: filtering, deduplication, tokenization, packing and search.

Operators take a DataFrame with ``doc_id`` (an integer) and ``text``. Those that return documents
pass through all other columns, regardless of name, except that an output column overwrites an input
column with the same name. ``jobs`` runs each operator on a data directory.
"""

from panelwatch.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
