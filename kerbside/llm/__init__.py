"""Text corpus preparation for LLM training: filtering, deduplication, redaction, mixing and tokenization.

A corpus is a DataFrame with an integer ``doc_id`` column and a string ``text`` column. Nothing else in the library
depends on this subpackage. See README.md in this directory for an overview of the operators.
"""
