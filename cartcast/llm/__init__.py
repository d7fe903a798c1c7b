"""Text corpus preparation for language-model training: filtering, deduplication, scanning and mixing.

Operators take a DataFrame with a ``text`` column; those that compare documents also require ``doc_id``.
Operators that add columns preserve the existing ones, overwriting any with the same name. Null text is treated
as an empty string. Text offsets are zero-based code point indices, and end offsets are exclusive.

Nothing else in the library depends on this package.
"""
