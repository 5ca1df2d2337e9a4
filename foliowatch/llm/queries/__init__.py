"""Predefined queries that each apply one operator to a full table in ``data_dir`` and return per-row results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from foliowatch.llm.decontamination import flag_leaks
from foliowatch.llm.extraction import extract_articles
from foliowatch.llm.packing import assemble_sequences, pack_pieces
from foliowatch.llm.packing.pieces import tokenize_into_pieces
from foliowatch.llm.pii import train_corpus_tagger, find_personal_data
from foliowatch.llm.pii.patterns import PII_KINDS
from foliowatch.llm.quality import QualityModel, score_quality, train_quality_model
from foliowatch.llm.repeats import remove_duplicate_substrings
from foliowatch.llm.search import quantize, top_inner_products
from foliowatch.llm.simhash import group_near_duplicates
from foliowatch.llm.token_counts import UnigramVocabulary, count_tokens
from foliowatch.llm.urls import UrlPolicy, classify_urls
from foliowatch.llm.urls.rules import ALLOW, BLOCK, Rule

MIN_QUALITY = 0.3
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
TOKEN_COUNT_VOCABULARY = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document. The counts and digest include only regex-confirmed spans."""
    docs_df = read_table(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(docs_df, train_corpus_tagger(docs_df)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_KINDS
        ),
        sha2(serialize_spans(filter_spans(*PII_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens under the best unigram segmentation."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        tokenizer_file(TOKEN_COUNT_VOCABULARY, tokenizer_dir)
    )
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id", "n_tokens"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for each embedding whose id is divisible by 50."""
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_inner_products(
        vectors_df, vectors_df.filter(col("vec_id") % 50 == 0), k=5
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, with 20% of the labels held out from training."""
    docs_df = read_table(spark, data_dir, "documents")
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    scored_df = score_quality(docs_df, quality_model(docs_df, data_dir))
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics from removing all duplicate substrings of at least 400 bytes.

    The last two columns cover passages of over 50 words shared with another document, regardless of byte length.
    """
    n_bytes = zeroifnull(octet_length("text")).cast("long")
    n_shared_bytes = aggregate(
        "shared", lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), length=400, shared_words=51
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        size("shared").cast("long").alias("n_shared_passages"),
        n_shared_bytes.alias("n_shared_bytes"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the number of matched items and the closest match."""
    flagged_df = flag_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    closest_match = get("leaks", 0)
    return flagged_df.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        closest_match["item_id"].alias("item_id"),
        zeroifnull(closest_match["similarity"]).alias("similarity"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_articles(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack all documents into 2048-token sequences, aiming to minimize the sequence count."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL and its host's links."""
    return classify_urls(read_table(spark, data_dir, "pages"), UrlPolicy(URL_RULES))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or directory ``<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def quality_model(docs_df: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality model on the labels in ``data_dir``, excluding the held-out set."""
    return train_quality_model(
        docs_df,
        read_table(docs_df.sparkSession, data_dir, "labels").filter(~_is_held_out()),
    )


def build_packing_plan(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's placement, replacing its token ids with a checksum to avoid shuffling them."""
    pieces_df = (
        _tokenize_into_pieces(docs_df, tokenizer_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    return pack_pieces(pieces_df, SEQUENCE_TOKENS)


def build_training_sequences(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the packed sequences, including their token ids."""
    return assemble_sequences(
        pack_pieces(_tokenize_into_pieces(docs_df, tokenizer_dir), SEQUENCE_TOKENS)
    )


def _tokenize_into_pieces(docs_df: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    return tokenize_into_pieces(
        docs_df,
        tokenizer_file(PACKING_TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
