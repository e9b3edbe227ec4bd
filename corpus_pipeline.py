"""Turn raw documents into packed training sequences: filter by language, filter by quality, remove
near-duplicates, and pack the remaining documents.

Each stage takes the previous stage's output and fits any models or rules it needs on that data.
"""

from pyspark.sql import DataFrame, SparkSession

from cartcast.llm import queries
from cartcast.llm.jaccard_join import drop_near_duplicates
from cartcast.llm.tasks import filter_by_computed_columns
from cartcast.operators.skew import repartition_small_input
from cartcast.scratch import materialize


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages in ``lang``.

    If no row has a language label, every text containing a letter is kept. Long texts are not
    truncated, duplicate rows get the same result, all input columns are preserved regardless of
    name, and empty input gives empty output.
    """
    input_columns = ("doc_id", "text", "lang")
    return filter_by_computed_columns(
        repartition_small_input(docs),
        input_columns,
        queries.fit_and_predict_language,
        "NOT rejected",
    )


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short or repetitive, or match a rule learned from ``labels``.

    If no row has a label, only the fixed rules apply. Long texts are not truncated, duplicate rows
    get the same result, all input columns are preserved regardless of name, and empty input gives
    empty output.
    """

    def apply_quality_rules(texts: DataFrame) -> DataFrame:
        return queries.learn_and_apply_quality_rules(texts, sf_dir)

    return filter_by_computed_columns(
        repartition_small_input(docs), ("doc_id", "text"), apply_quality_rules, "kept"
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of exact or near-duplicates.

    Identical rows are duplicates, as are all null and blank texts. Long texts are not truncated.
    All input columns are preserved regardless of name, and empty input gives empty output.
    """
    return drop_near_duplicates(repartition_small_input(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document chunk.

    A null or empty text becomes one EOS token, a long text spans as many sequences as needed, and
    duplicate rows are each packed. Other columns are ignored; empty input gives empty output.
    """
    return queries.pack_with_checksums(repartition_small_input(docs))


STAGES = [
    ("language_id", filter_by_language),
    ("quality_rules", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the dataset's documents, materializing each stage's output."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
