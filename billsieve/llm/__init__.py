"""Operators that prepare text corpora for training language models. Nothing else in billsieve depends on them.

Document operators read the `text` column, and `doc_id` when they need to identify documents. Operators that add
columns overwrite existing columns with the same name and preserve all others, regardless of name.
"""
