"""From raw documents to training sequences: the stages of ``depotline.llm`` in order.

Each stage takes (spark, docs, source_dir) and returns what it keeps. ``run``
writes the result of each stage as Parquet under the session's shared folder and
reads it back for the next, so a lost executor costs a part of one stage only.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from depotline.llm import mixing, packing, private_data, quality, simhash
from depotline.sources.tables import fresh_work_root, read_table, table_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules, from hosts that do."""
    return quality.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def mask_private_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with personal data masked in their text."""
    return private_data.mask_private_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.take_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Where each document's tokens go in sequences of fixed length."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("private data", mask_private_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the pieces of the packed sequences."""
    root = fresh_work_root(spark, "corpus")
    docs = read_table(spark, source_dir, "documents")
    for k, (name, stage) in enumerate(STAGES):
        path = table_path(root, f"{k + 1}-{name.replace(' ', '-')}")
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
