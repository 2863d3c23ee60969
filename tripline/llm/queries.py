"""Each corpus operator applied to a whole table: ``query(spark, root) -> DataFrame``.

Tables are read from ``{root}/{name}.parquet``.  Vocabulary files are looked
up in the folder ``tokenizers``, by default the one that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm import (
    alignment,
    byte_bpe,
    conversations,
    embeddings,
    language,
    licenses,
    packing,
    quality,
    repeats,
    sharding,
    simhash,
    toxicity,
    warc,
)
from tripline.llm.texts import text_slices
from tripline.operators.storage import stored
from tripline.session import new_run_folder

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: The two vocabularies that are compared; the first one's JSON form holds the same ids.
ALIGNED_VOCABULARIES = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"


#: Session setting for how much of a table travels to a Python worker at once, and what suits long texts.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table under ``root``. Unless the session has its own bound, texts then go to Python a few megabytes at a time."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(name: str, tokenizers: str | None = None) -> bytes:
    return byte_bpe.read_vocabulary(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near copies for every document."""
    return simhash.near_duplicates(table(spark, root, "documents"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document, and whether the quality rules keep it."""
    docs = table(spark, root, "documents")
    return quality.judge_quality(docs, quality.learn_rules(docs, table(spark, root, "labels")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in one of 24 shards of near-equal size."""
    placed = sharding.shard_by_size(table(spark, root, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = table(spark, root, "documents")
    held_out = language.fold(F.col("doc_id"), 3) == 1
    found = language.identify(docs, language.learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def page_captures(spark: SparkSession, root: str) -> DataFrame:
    """Pages written to web archives and read back in the order of their URLs' histories.

    The table has no capture times, so pages count as captured a second apart in the order of their ids.
    """
    at = F.timestamp_seconds(F.lit(1_672_531_200) + F.pmod(F.coalesce("page_id", F.lit(0)), F.lit(10**9)))
    archives = new_run_folder(spark, "archives")
    warc.write_archives(table(spark, root, "pages"), archives, F.date_format(at, "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    histories = warc.capture_histories(warc.read_index(spark, archives))
    return histories.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured")


def byte_token_digests(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of every document's byte-level ids, and the digest of the bytes they decode to."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    shared = spark.sparkContext.broadcast(vocabulary(BYTE_VOCABULARY, tokenizers))

    def digest(batches):
        bpe = byte_bpe.coder(shared.value)
        decimal = [str(n) for n in range(len(bpe.token_lengths))]
        sha = lambda content: hashlib.sha256(content).hexdigest()
        for batch in text_slices(batches):
            ids, offsets = bpe.encode([t or "" for t in batch.column("text").to_pylist()])
            decoded, ends = bpe.decode(ids)
            spans = list(zip(offsets[:-1].tolist(), offsets[1:].tolist()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(np.diff(offsets)),
                    pa.array([sha(",".join(map(decimal.__getitem__, ids[a:b].tolist())).encode()) for a, b in spans], pa.string()),
                    pa.array([sha(decoded[ends[a] : ends[b]]) for a, b in spans], pa.string()),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.mapInArrow(digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def packed_pieces(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    words = vocabulary(WORD_VOCABULARY, tokenizers)
    pieces = packing.token_pieces(table(spark, root, "documents"), words, with_ids=False)
    return packing.pack(stored(pieces, "token-pieces"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every embedding at cosine 0.9 or more."""
    return embeddings.near_duplicate_vectors(table(spark, root, "embeddings"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages of 100 bytes that stand earlier in the corpus."""
    left = repeats.remove_repeats(table(spark, root, "documents"))
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint")
    return left.select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, root, "documents")
    held_out = language.fold(F.col("doc_id"), 4) == 2
    model = toxicity.learn_toxicity(toxicity.labelled_texts(docs.where(~held_out), table(spark, root, "labels")))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "passages")


def token_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies overlap in every document."""
    ranks, model = (vocabulary(name, tokenizers) for name in ALIGNED_VOCABULARIES)
    return alignment.align_tokens(table(spark, root, "documents"), ranks, model)


def license_statements(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or granted in every document."""
    return licenses.scan_licenses(table(spark, root, "documents"))


def conversation_repairs(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``ids``, also of those that ``turns`` has nothing of."""
    found = conversations.summarise_repairs(conversations.repair_conversations(turns))
    nothing = {name: 0 for name in found.columns[1:7]} | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return ids.select("conv_id").distinct().join(found, "conv_id", "left").fillna(nothing)
