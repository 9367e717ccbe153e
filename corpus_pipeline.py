"""From raw documents to the token ids of a training corpus, in five stages.

Each stage takes the Spark session, the documents that the one before it kept,
and the folder with the tables.  Between stages the documents are written to the
shared checkpoint folder, so a lost executor costs no more than part of a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.byte_bpe import default_ranks_path, encode
from tidemark.llm.line_dedup import remove_repeated_lines
from tidemark.llm.mixing import mixed_documents
from tidemark.llm.near_duplicates import keep_one_of_each_group
from tidemark.llm.quality_classifier import keep_good
from tidemark.llm.shingles import Similarity
from tidemark.llm.tables import prepare, read, stored

#: Documents are near duplicates from four fifths of common five-word shingles on, as lines are.
NEAR_DUPLICATES = Similarity(k=5, num=4, den=5, lower=True, min_words=0)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good(docs, read(spark, sf_dir, "labels"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that repeat an earlier line of any document; n_chars follows the text."""
    cut = remove_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    return cut.select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs, NEAR_DUPLICATES)


def in_proportion(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take and repeat documents so that each source supplies its share of the words."""
    return mixed_documents(docs)


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts: doc_id, n_tokens, and ids as little-endian 32-bit integers."""
    prepare(spark)
    return encode(docs, default_ranks_path()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("source mix", in_proportion),
    ("byte-level BPE", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents below ``sf_dir`` through all stages."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-pipeline")
    return docs
