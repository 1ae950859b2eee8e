"""Corpus preparation for language-model training: cleaning, deduplication, mixing, tokens.

Every operator takes and returns DataFrames.  Documents are rows of
``doc_id, text, lang, source, n_chars``; operators read the columns they name
and ignore all others, so extra columns never clash with their own.
``jobs`` applies the operators to stored tables.
"""
