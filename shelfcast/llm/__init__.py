"""Corpus preprocessing for language model training: filtering, deduplication, scoring and tokenization.

A *documents* table has an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise, an operator

- returns every input row, including duplicates and rows with a null id, with its output columns added;
- overwrites input columns that share a name with an output column, and passes all others through unchanged;
- treats null text as empty, and processes whole texts, using memory proportional to the longest one;
- returns empty output for empty input.

Nothing else in the library depends on this package.
"""
