"""Prepare text corpora for language model training: filter, deduplicate, mix and tokenise.

The operators take a DataFrame of documents with the columns `doc_id` and `text`. Null text is
treated as empty, text is never truncated, and ids may be null or duplicated. Extra columns may have
any name: they are ignored, or passed through unchanged where an operator returns whole rows. Empty
input produces an empty result.

Nothing else in the library depends on this package.
"""
