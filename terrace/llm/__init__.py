"""Text preprocessing for language-model training: extraction, filtering, deduplication and tokenization.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, null text is treated as empty, each input row produces one output row even if
its ID is null or duplicated, other columns are ignored regardless of name, and empty input produces
empty output. Functions that filter or edit documents preserve the input columns.

Nothing else in the library depends on this package.
"""
