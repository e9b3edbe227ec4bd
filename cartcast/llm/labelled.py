"""Sample labelled documents for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.operators.skew import repartition_for_fanout

# The sampled ids and labels are broadcast; this many rows take 16 MB.
MAX_SAMPLE_ROWS = 1_000_000

_FOLDS, _HELD_OUT_FOLD = 4, 2


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% evaluation holdout. Null ids are never held out."""
    fold = F.crc32(F.col("doc_id").cast("string")) % _FOLDS
    return fold.eqNullSafe(_HELD_OUT_FOLD)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_rows`` labelled documents.

    The ids with the smallest hashes are selected, so the sample is independent of row order and
    partitioning. Null ids and labels other than 0 and 1 are ignored. For duplicate ids, the labels
    are averaged and the lexicographically smallest text is used.
    """
    if not 0 < max_rows <= MAX_SAMPLE_ROWS:
        raise ValueError(f"A training sample holds 1 to {MAX_SAMPLE_ROWS} rows")
    label_value = F.col(label_col).cast("double")
    sampled_labels = (
        labels.filter(label_value.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label_value).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    texts = repartition_for_fanout(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id"),
        "doc_id",
    )
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
