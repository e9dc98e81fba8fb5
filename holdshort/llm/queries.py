"""Full-table queries that run the corpus operators on a data directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from holdshort.llm import mixing, packing, quality_classifier, toxicity
from holdshort.llm.embedding_duplicates import embedding_groups
from holdshort.llm.html_extraction import extract_main_text, fit_extraction
from holdshort.llm.jaccard_join import near_duplicate_groups
from holdshort.llm.labelled import with_prediction
from holdshort.llm.page_examples import generate_starter_pages
from holdshort.llm.quality_rules import evaluate_quality
from holdshort.llm.token_files import read_token_files, write_token_files
from holdshort.llm.tokens import Encoder
from holdshort.llm.url_examples import generate_starter_urls
from holdshort.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    train_url_model,
)
from holdshort.sources.scratch import new_scratch_path
from holdshort.sources.tables import read_table, read_tables

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
VOCABULARY = "word_bpe_49k.json"
# The vocabulary's IDs fit in 16 bits, which halves shuffle and storage size for packed sequences.
PACKED_ID_TYPE = "<u2"
SEQUENCE_LENGTH = 4096
# End-of-document token IDs for packed sequences and token files, respectively.
PACKED_END_ID, STORED_END_ID = 1, 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model, excluding holdout labels, and score every document."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    return with_prediction(
        docs, toxicity.train_toxicity(docs, labels).score(), toxicity.THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model, excluding holdout labels, and score every document."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    model = quality_classifier.train_quality(docs, labels)
    return with_prediction(docs, model.score(), quality_classifier.THRESHOLD)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words, symbols and repeats, and flag short, repetitive and outlier documents."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    quality_df = evaluate_quality(read_table(spark, data_dir, "documents"))
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with the same label and a cosine similarity of at least 0.98."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to the starter model."""
    model = train_url_model(generate_starter_urls(spark))
    classified_df = classify_urls(
        read_table(spark, data_dir, "pages"), URL_RULES, model
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with the starter model."""
    pages = read_table(spark, data_dir, "pages")
    model = fit_extraction(generate_starter_pages())
    return extract_main_text(pages, model).select("page_id", "url", "text", "n_chars")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the production data mix."""
    sizes_df = mixing.document_sizes(read_table(spark, data_dir, "documents"))
    copies_df = mixing.with_copies(sizes_df, mix_plan(sizes_df))
    return copies_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def mix_plan(sizes_df: DataFrame) -> DataFrame:
    """Plan the production data mix.

    Allocates `MIX_BUDGET` times the total word count by `SOURCE_WEIGHTS`, capped at `MAX_EPOCHS`.
    """
    weights = mixing.cyclic_weights(sizes_df, SOURCE_WEIGHTS)
    return mixing.plan_epochs(
        sizes_df, mixing.allocate_targets(sizes_df, weights, MIX_BUDGET, MAX_EPOCHS)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences and return each chunk's position and token checksum."""
    docs = read_table(spark, data_dir, "documents")
    chunks_df = packing.cut_pieces(
        docs, Encoder.from_file(VOCABULARY, PACKED_END_ID), SEQUENCE_LENGTH
    )
    return packing.pack(_with_checksum(chunks_df), SEQUENCE_LENGTH)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read them back, replacing `ids` with a checksum."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(docs, Encoder.from_file(VOCABULARY, STORED_END_ID), output_dir)
    return _with_checksum(read_token_files(spark, output_dir))


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")
