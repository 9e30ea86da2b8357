"""Operators that prepare a text corpus for training a language model.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Null text is treated as empty,
empty input produces empty output, and any other columns are ignored or passed through unchanged,
regardless of their names. Operators that compare documents first apply
:func:`roadflow.llm.corpus.deduplicate_by_id` to handle null and duplicate IDs.
"""
