"""Text preprocessing for language model training: filtering, deduplication, mixing, packing and file formats.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column; some also need `source` or
`lang`. Null text is treated as empty. Other columns may have any name and are ignored, or passed through
where documented. An output column overwrites any input column of the same name.
"""
