"""Text corpus preparation for language model training.

Filtering: ``quality_rules``, ``quality_classifier`` and ``url_filter``. Deduplication:
``simhash``, ``embedding_dedup`` and ``repeated_passages``. Privacy: ``personal_data``. Training set
assembly: ``mixing``, ``packing`` and ``chat``. ``queries`` runs each on a directory of tables.

Every operator processes texts of any length without truncation and returns an empty result for an
empty table. Each documents how it handles nulls, ties, duplicate rows and extra columns.

Nothing else in the library depends on this package.
"""
