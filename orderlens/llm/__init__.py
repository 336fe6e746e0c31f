"""Operators for building language-model training corpora out of a table of
documents (doc_id, text, lang, source, n_chars).

Each module holds one operator with a general interface over any DataFrame,
and a function of (spark, data_dir) that runs it over the whole ``documents``
table.  A null text counts as an empty one everywhere, and operators read only
the columns they are told to, so extra columns never clash with theirs.
"""
