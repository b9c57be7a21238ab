"""Read a corpus and join results back to it, avoiding shuffles of the text where possible."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txfeatures.operators.bounded import MAX_BROADCAST_ROWS, broadcast_if_small
from txfeatures.workspace import materialize

WHITESPACE = r"\x20\x09-\x0D"
ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def select_texts(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(doc_id(), sanitized_text())


def row_key() -> Column:
    """Build the ``row`` key: the document ID plus a text hash to distinguish equal or null IDs."""
    return F.struct(doc_id(), F.xxhash64(sanitized_text()).alias("text_hash")).alias(
        "row"
    )


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(row_key(), sanitized_text())


def replace_row_key_with_doc_id(findings_df: DataFrame) -> DataFrame:
    """Replace the ``row`` key with a leading ``doc_id`` column."""
    return findings_df.select("row.doc_id", *findings_df.drop("row").columns)


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join on a single column, treating null keys as equal."""
    right_key = make_unique_column_name(f"other_{join_key}", left_df, right_df)
    renamed_df = right_df.withColumnRenamed(join_key, right_key)
    return left_df.join(
        renamed_df, F.col(join_key).eqNullSafe(F.col(right_key)), how
    ).drop(right_key)


def make_unique_column_name(name: str, *dfs: DataFrame) -> str:
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def anti_join(
    docs_df: DataFrame, join_key: Column, excluded_keys_df: DataFrame
) -> DataFrame:
    """Return the rows whose ``join_key`` is not in the single-column ``excluded_keys_df``."""
    right_key = make_unique_column_name("dropped", docs_df)
    keys_df = broadcast_if_small(
        materialize(excluded_keys_df.toDF(right_key), "dropped")
    )
    return docs_df.join(keys_df, join_key == F.col(right_key), "left_anti")


def with_findings(
    df: DataFrame, findings_df: DataFrame, join_key: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, a sorted and possibly empty array of each row's findings as structs.

    ``findings_df`` should be materialized and narrow, with at most a few rows per word of text.
    It is counted and, if small enough, broadcast to avoid shuffling the text.
    """
    finding = F.struct(
        *(column for column in findings_df.columns if column != join_key)
    )
    grouped_df = findings_df.groupBy(join_key).agg(
        F.sort_array(F.collect_set(finding)).alias(output_col)
    )
    if findings_df.count() <= MAX_BROADCAST_ROWS:
        grouped_df = F.broadcast(grouped_df)
    return null_safe_join(df, grouped_df, join_key, "left").withColumn(
        output_col, F.coalesce(output_col, F.array())
    )
