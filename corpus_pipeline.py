"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents left so far and the folder of the
other tables.  ``run`` writes every stage's result before the next one reads it,
so a stage is computed once and a lost executor costs one stage at most.

All stages but the last return the columns they were given, whatever else the
table holds.  A null or empty text fails the quality rules.  Of equal texts the one
with the smallest id stays; rows that repeat it, id included, are that document
and stay too.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm import packing, quality, repeats, simhash, toxicity
from tripline.llm.queries import WORD_VOCABULARY, table, vocabulary
from tripline.llm.texts import clear_name
from tripline.operators.storage import passing_tables, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep, learned from the labelled ones."""
    return quality.keep_good(docs, quality.learn_rules(docs, table(spark, sf_dir, "labels")))


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labelled ones, lets pass."""
    model = toxicity.learn_toxicity(toxicity.labelled_texts(docs, table(spark, sf_dir, "labels")))
    return toxicity.drop_toxic(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_per_group(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 100 bytes that stand earlier; part of a character left at a cut goes too."""
    own = {c: clear_name(f"own_{c}", docs.columns) for c in docs.columns if c.lower() in ("kept", "removed")}  # names of the result
    # Decoding in a function of its own would give every task a second Python worker, which then stays for later stages.
    left = repeats.remove_repeats(docs.withColumnsRenamed(own), as_text=True)
    text = F.when(F.size("removed") > 0, F.col("kept")).otherwise(F.col("text"))
    left = left.withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint"))
    return left.select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, placed in sequences of 2048."""
    return packing.pack(stored(packing.token_pieces(docs, vocabulary(WORD_VOCABULARY)), "token-pieces"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("toxicity", drop_toxic_documents),
    ("near copies", drop_near_copies),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents; what earlier stages stored goes once the next one has ended."""
    docs = table(spark, sf_dir, "documents")
    with passing_tables(spark) as drop_earlier:
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
            drop_earlier()
    return docs
