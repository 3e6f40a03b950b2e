"""Preparing text corpora for language-model training on Spark.

Each module holds one operator over tables of documents, web pages or
embeddings; :mod:`eodlake.llm.queries` runs them over whole tables.
"""
