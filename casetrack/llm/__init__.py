"""Text preprocessing for language-model training: cleaning, deduplication, scoring and packing.

Every operator takes a DataFrame of documents with an integer `doc_id` column and a `text` column.
Nothing else in the library depends on this package.
"""
