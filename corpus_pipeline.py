"""From raw documents to packed training sequences, in four stages.

Every stage reads what the one before has written.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from paddock.llm.language import UNKNOWN, fit_languages, identify_languages
from paddock.llm.minhash import link_documents
from paddock.llm.packing import pack_documents, read_definition
from paddock.llm.suffixes import remove_repeats
from paddock.operators.sinks import fresh_root, write_table
from paddock.sources.tables import read_table

# Below this probability no language is more likely than all others together.
LEAST_SCORE = 0.5


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is told from their text; texts without letters or of unsure language go.

    Languages are learned from the column ``lang``.  If it names none, no text
    can be judged, and all that have letters stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = identify_languages(docs, model)
    return judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id; rows without an id stay.

    Rows that share an id are told apart by their text: one goes only if its
    text is a near copy, or if id and text are repeated.
    """
    keyed = docs.where("doc_id is not null").withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = link_documents(keyed, id="_key").select("_key", "component_id").distinct()
    named = keyed.select("_key", "doc_id").join(groups, "_key")
    kept = named.groupBy("component_id").agg(F.min(F.struct("doc_id", "_key")).alias("first")).select("first._key")
    copy = F.row_number().over(W.partitionBy("_key").orderBy("_key"))
    firsts = keyed.join(kept, "_key", "left_semi").withColumn("_copy", copy).where("_copy = 1")
    return firsts.select(docs.columns).unionByName(docs.where("doc_id is null"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 200 bytes and more that occur more than once; all documents stay."""
    rest = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    left = remove_repeats(docs, characters=True, carry=rest).withColumn("text", F.col("kept").cast("string"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    return pack_documents(docs, read_definition())


STAGES = [
    ("language", known_languages),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one has written."""
    docs, root = read_table(spark, sf_dir, "documents"), fresh_root(spark, "corpus")
    for name, stage in STAGES:
        docs = spark.read.parquet(write_table(stage(spark, docs, sf_dir), root, name))
    return docs
