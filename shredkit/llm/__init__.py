"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface (DataFrames in, DataFrames out) and, at its end, the job that
applies it to the `documents` table of a folder.  `documents` has the columns doc_id, text, lang, source and n_chars;
any further columns pass through untouched.
"""
