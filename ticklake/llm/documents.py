"""Document column expressions shared by all operators."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_TYPE = "struct<id: long, tag: long>"

_NULL_ID_SENTINEL = 2**63 - 1


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary")


def valid_text() -> Column:
    """Return the text with invalid UTF-8 replaced by U+FFFD, treating null as empty."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def doc_key() -> Column:
    """Return the key that identifies a document in shuffles.

    Keys sort by ``doc_id``, nulls last. A hash of the text distinguishes rows that share an id.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))
    return F.struct(doc_id.alias("id"), F.xxhash64(text_bytes()).alias("tag")).cast(
        KEY_TYPE
    )


def doc_id_from_key(document_key: Column) -> Column:
    """Extract the ``doc_id`` from a `doc_key`."""
    return F.nullif(document_key["id"], F.lit(_NULL_ID_SENTINEL))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document ``key`` and its ``text`` as bytes."""
    return docs.select(doc_key().alias("key"), text_bytes().alias("text"))


def assign_fold(num_folds: int) -> Column:
    """Hash ``doc_id`` into one of ``num_folds`` folds for train/holdout splits."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def with_struct_fields(docs: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns of the same names."""
    temp_column = temp_column_name()
    with_struct = docs.withColumn(temp_column, struct_column)
    fields = with_struct.schema[temp_column].dataType.names
    return with_struct.withColumns(
        {name: F.col(temp_column)[name] for name in fields}
    ).drop(temp_column)


def join_results_by_key(docs: DataFrame, results: DataFrame) -> tuple[DataFrame, str]:
    """Left join ``results`` on the document ``key`` as a struct column, null if unmatched.

    Returns the joined DataFrame and the struct column's unique name.
    """
    result_column = temp_column_name()
    join_key = temp_column_name()
    result_structs = results.select(
        F.col("key").alias(join_key), F.struct("*").alias(result_column)
    )
    joined = docs.withColumn(join_key, doc_key()).join(result_structs, join_key, "left")
    return joined.drop(join_key), result_column


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"helper_{uuid.uuid4().hex}"
