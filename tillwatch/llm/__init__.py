"""Prepare a text corpus for training language models.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented
otherwise, they all handle edge cases the same way:

* Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
* Each text is processed whole. Task memory scales with the longest text, not the table size.
* Rows with a null ``doc_id`` are processed normally and sort last when ids are the tiebreaker.
* Duplicate rows each get the same result, and empty input produces empty output.
* Extra columns are passed through or ignored. Output columns replace any with the same name.
"""
