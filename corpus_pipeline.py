"""From raw documents to shuffled training shards, in five stages.

Each stage takes the documents that the one before kept and applies its own
decision to them; ``run`` writes the result of each to the shared folder, so
that a lost executor repeats one stage's work at most.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import language, mixing, near_duplicates, positional_index, sharding
from ledgerlens.llm.tables import read_table
from ledgerlens.session import new_run_dir


def known_language(
    spark: SparkSession, docs: DataFrame, data_dir: str, wanted: Collection[str] | None = None, least_score: float = 0.5
) -> DataFrame:
    """Keep documents whose language is recognised, and note it in ``lang``.

    The languages are learnt from the documents that are labelled. A document
    goes if it has no letters, if its language is not one of ``wanted`` (by
    default all that were learnt), or if that language's probability is below
    ``least_score``. Where no document is labelled there is nothing to learn:
    every text with letters is kept then, and ``lang`` stays as it is.
    """
    model = language.train(docs.where(F.col("lang") != language.UNDETERMINED))
    if not model[0]:
        return docs.where(language.has_letters(F.col("text")))
    found = docs.select(F.struct("*").alias("row"), language.language_of(docs, model).alias("found"))
    kept = (F.col("found.lang") != language.UNDETERMINED) & (F.col("found.score") >= least_score)
    if wanted is not None:
        kept &= F.col("found.lang").isin(*wanted)
    return found.where(kept).select(F.col("row").withField("lang", F.col("found.lang")).alias("row")).select("row.*")


def _named(docs: DataFrame) -> DataFrame:
    """Each document as a struct ``row``, its ``text``, and its ``name``: a hash
    of id and text, as an id can be null or given to several texts."""
    return docs.select(F.struct("*").alias("row"), "text", F.xxhash64("doc_id", "text").alias("name"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id.

    A document without an id is kept if no other of its group has one. Different
    texts that share an id are different documents.
    """
    named = _named(docs)
    groups = near_duplicates.near_duplicate_groups(named.select(F.col("name").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("name"), "component_id").distinct()
    order = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row.doc_id", "name")
    first = named.select(order.alias("order"), "name").join(groups, "name").groupBy("component_id").agg(F.min("order").alias("first"))
    return named.join(first.select("first.name"), "name", "left_semi").dropDuplicates(["name"]).select("row.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more of the words repeat benchmark passages."""
    named = _named(docs)
    found = positional_index.contamination(named.select(F.col("name").alias("doc_id"), "text"), read_table(spark, data_dir, "benchmark"))
    found = found.where("contaminated").select(F.col("doc_id").alias("name")).distinct()
    return named.join(found, "name", "left_anti").select("row.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take whole documents from every source up to its budget, some of them twice."""
    return mixing.mix_documents(docs)


def shuffled_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document its shard and slot in a reproducible shuffle."""
    return sharding.assign_shards(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("mixing", mixed_sources),
    ("sharding", shuffled_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
