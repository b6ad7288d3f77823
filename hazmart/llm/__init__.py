"""Preparation of language-model training data: documents, web pages, chats and embeddings.

Each module holds one operator that takes and returns DataFrames, and one
function of ``(spark, location)`` that applies it to a whole table. Nothing
outside this subpackage imports it.
"""
