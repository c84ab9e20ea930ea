"""Prepare text corpora for language-model training: filter, deduplicate, mix, shard and encode.

Documents are rows with a `doc_id` (bigint) and a `text`; some operators also read a `source`. Null
text is always treated as an empty string. Each operator's docstring describes how it handles other
nulls, duplicate rows and extra columns.
"""
