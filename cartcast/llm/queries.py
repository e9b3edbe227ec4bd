"""Queries that run the corpus operators on a dataset's full tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.llm import (
    collocations,
    jaccard_join,
    language_id,
    lexical_search,
    main_text,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    token_files,
    trie_bpe,
)
from cartcast.llm.labelled import is_held_out
from cartcast.llm.tokenization import TokenizerFile, with_token_ids
from cartcast.operators.skew import repartition_small_input
from cartcast.scratch import materialize, create_scratch_folder
from cartcast.sources.dataset import read_parquet, table_path

TABLE_SCHEMAS = {
    "benchmark": "item_id long, text string",
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}

SHARD_COUNT = 24
QUALITY_CUTOFF = 0.7
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 0
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1
SEQUENCE_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table in full."""
    return read_parquet(spark, table_path(data_dir, table), TABLE_SCHEMAS[table])


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards in three regions, and report their shard after adding a 25th.

    ``size`` is the text length in bytes plus 8 for the id. ``law`` is always ``key``: placement
    depends only on the id and the shard count, and rows only move to the added shard. This holds
    between a tree and its ``grown()`` version; two trees built separately with ``uniform`` may
    move more rows.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    tree = sharding.ShardTree.uniform(SHARD_COUNT)
    sharded_df = sharding.with_shard(metadata_df, tree)
    resharded_df = materialize(
        sharding.with_shard(sharded_df, tree.grown(), prefix="grown_")
    )
    placement_cols = (
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
        "region",
        "rack",
    )
    return sharding.with_slot(resharded_df, metadata_df.columns).select(
        *metadata_df.columns, *placement_cols
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained without the held-out labels."""
    docs = _read_documents(spark, data_dir)
    model = quality_classifier.fit_quality_model(
        docs, _read_training_labels(spark, data_dir), "quality"
    )
    return quality_classifier.with_quality_score(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_CUTOFF).cast("int").alias("predicted"),
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it passes, and the rejecting rule if any."""
    return learn_and_apply_quality_rules(
        _read_documents(spark, data_dir), data_dir
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rejected_by",
    )


def learn_and_apply_quality_rules(docs: DataFrame, data_dir: str) -> DataFrame:
    """Learn quality rules from the ``docs`` with training labels and apply them to all ``docs``."""
    labels = _read_training_labels(docs.sparkSession, data_dir)
    rules = quality_rules.learn_quality_rules(docs, labels, "quality")
    return quality_rules.with_quality_verdict(docs, rules)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, cosine similarity and low-confidence flag."""
    return fit_and_predict_language(_read_documents(spark, data_dir)).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def fit_and_predict_language(docs: DataFrame) -> DataFrame:
    """Fit a language classifier on the training split and add its predictions to all ``docs``."""
    model = language_id.fit_language_model(docs.filter(~is_held_out()))
    return language_id.with_language(docs, model)


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and match count, at Jaccard >= 0.8 on five-word shingles."""
    return jaccard_join.cluster_near_duplicates(_read_documents(spark, data_dir))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as entropy-coded token files, read it back and summarise each document."""
    output_dir = create_scratch_folder(spark, "tokens")
    tokenizer = TokenizerFile.read(BYTE_TOKENIZER)
    token_files.write_token_files(
        _read_documents(spark, data_dir), output_dir, tokenizer, BYTE_END_ID
    )
    tokens_df = token_files.read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text, and return digests of the token ids and the decoded text."""
    tokenizer = TokenizerFile.read(BYTE_TOKENIZER)
    return trie_bpe.with_round_trip(_read_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into sequences of 2,048 tokens and return the position of each piece."""
    return pack_with_checksums(_read_documents(spark, data_dir))


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with a checksum."""
    tokenized_df = with_token_ids(docs, TokenizerFile.read(WORD_TOKENIZER), WORD_END_ID)
    pieces_df = packing.split_into_pieces(tokenized_df, SEQUENCE_TOKENS).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack(pieces_df, SEQUENCE_TOKENS)


def search_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten matching documents per benchmark item, to detect contamination."""
    queries_df = read_table(spark, data_dir, "benchmark").withColumnRenamed(
        "item_id", "query_id"
    )
    hits_df = lexical_search.search(_read_documents(spark, data_dir), queries_df)
    return hits_df.withColumnRenamed("query_id", "item_id")


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words for each language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts of its
    lowest-scoring split, and ``n`` is the language's total word count.
    """
    return collocations.find_collocations(_read_documents(spark, data_dir)).selectExpr(
        "lang",
        "bigint(rank) AS rank",
        "phrase",
        "count AS a",
        "head_count AS l",
        "tail_count AS r",
        "language_words AS n",
        "score",
    )


def extract_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article as plain text, using a model fitted on a markup-labelled sample."""
    pages = read_table(spark, data_dir, "pages")
    model = main_text.fit_extractor(main_text.label_by_markup(pages))
    extracted_df = main_text.with_main_text(repartition_small_input(pages), model)
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents"))


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())
