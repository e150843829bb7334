"""Operators that prepare text corpora for training language models.

Operators take a DataFrame with a ``text`` column. Those that compare documents also require an
integer ``doc_id``. Added columns replace input columns of the same name.
"""
