"""From raw documents to training shards, in five stages.

Each stage takes the documents that the stage before it kept, and is written
out before the next one starts, so lost executors cost one stage at most.  A
stage's input is deleted once its result is complete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pulseboard.llm.decontamination import remove_leaks
from pulseboard.llm.mixing import mixed
from pulseboard.llm.near_duplicates import one_of_each_class
from pulseboard.llm.quality import keep_good
from pulseboard.llm.sharding import with_shards
from pulseboard.llm.tables import read
from pulseboard.session import checkpoint_dir
from pulseboard.sources import sinks


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a limit or are outliers of their language and source."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return one_of_each_class(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark questions."""
    return remove_leaks(docs, read(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources until sources have their target weights."""
    return mixed(docs)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's shard and its place there."""
    return with_shards(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mixing", source_mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; the result lies in the shared checkpoint folder."""
    docs, folder = read(spark, sf_dir, "documents"), f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if number:
            done, files = sinks._hadoop_path(spark, f"{folder}/{number - 1}")
            files.delete(done, True)
    return docs
