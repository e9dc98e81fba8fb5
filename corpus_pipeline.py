"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output and the source table directory.
"""

from pyspark.sql import DataFrame, SparkSession

from holdshort.llm import mixing, packing
from holdshort.llm.jaccard_join import drop_near_duplicates
from holdshort.llm.quality_classifier import drop_low_quality, train_quality
from holdshort.llm.queries import (
    PACKED_END_ID,
    PACKED_ID_TYPE,
    SEQUENCE_LENGTH,
    VOCABULARY,
    mix_plan,
)
from holdshort.llm.tokens import Encoder
from holdshort.llm.toxicity import drop_toxic, train_toxicity
from holdshort.sources.scratch import materialize
from holdshort.sources.tables import read_table, read_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled data in `sf_dir`."""
    return drop_toxic(
        docs, train_toxicity(*read_tables(spark, sf_dir, "documents", "labels"))
    )


def remove_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in `sf_dir`."""
    return drop_low_quality(
        docs, train_quality(*read_tables(spark, sf_dir, "documents", "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share; repeated documents keep their ID."""
    return mixing.repeat_documents(docs, mix_plan(mixing.document_sizes(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's 16-bit token IDs and its position in a packed sequence.

    Use `packing.sequences` to concatenate the chunks.
    """
    encoder = Encoder.from_file(VOCABULARY, PACKED_END_ID)
    chunks = packing.cut_pieces(docs, encoder, SEQUENCE_LENGTH, PACKED_ID_TYPE)
    return packing.pack(chunks, SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_classifier", remove_poor),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing the output of each."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
