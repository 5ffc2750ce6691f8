"""Operators that turn a raw corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``, and vectors are rows with an integer
``vec_id`` and an ``embedding``. A *word* is a sequence of characters other than ASCII whitespace.

An id identifies one text or vector. Ids may be null or duplicated, and each operator documents how
it handles those cases. Reporting operators ignore any other input columns. Operators that return
the input rows preserve those columns, overwriting only ones that share a name with an added column.
An empty input produces an empty result.
"""
