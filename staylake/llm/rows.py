"""Composite join keys for filtering documents whose ids may not be unique."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Select ``text`` and a non-null composite ``doc_id`` built from the id and a content hash.

    The keys sort in the same order as the original ids, with null ids last.
    """
    return docs.select(_doc_key(docs).alias("doc_id"), "text")


def filter_by_doc_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join ``docs`` with ``keys``, whose ``doc_id`` comes from ``with_doc_key``."""
    return docs.join(keys, _doc_key(docs) == keys["doc_id"], how)


def _doc_key(docs: DataFrame) -> Column:
    doc_id = docs["doc_id"]
    content_hash = F.xxhash64(docs["text"].cast("string"))
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("id"),
        content_hash.alias("content"),
    )
