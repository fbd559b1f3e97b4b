"""Text corpus preparation for language-model training: cleaning, deduplication and packing.

Operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise, null text is
treated as empty, texts are processed in full, and empty input produces empty output. Other columns
never affect the result, but are overwritten if they share a name with an output column.
"""
