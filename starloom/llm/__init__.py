"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its operators take DataFrames with a `text`
column; those that compare documents also require an integer `doc_id`. Output columns overwrite
input columns of the same name.
"""
