"""The corpus operators applied to stored tables, each returning digests of its full result.

Every function takes ``(spark, root)``, where ``root`` holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import bpe, embedding_dedup, infilling, language_id, lm_scoring, mixing, packing, ranked_search, simhash_dedup, substring_dedup, toxicity


SENT_IDS = 1_000_000  # about 32 MB


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out() -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def hex64(bits: Column) -> Column:
    """16 lower-case hex digits of a long."""
    return F.lpad(F.lower(F.hex(bits)), 16, "0")


def marked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` with ``marked``, true where ``doc_id`` is in ``ids`` and null elsewhere.

    Up to ``SENT_IDS`` ids go to every task, so that the texts stay where they are; with more, Spark
    chooses the join.
    """
    ids = ids.select("doc_id", F.lit(True).alias("marked")).distinct()
    return docs.join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids, "doc_id", "left")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words per document, words removed because their 50-word passage stands in an earlier document, and a digest of the rest."""
    found = substring_dedup.remove_repeated_passages(_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links, group and whether it stays, for every vector; vectors of one label link from cosine 0.93 on."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, root, "embeddings"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and group of every document; fingerprints link at two differing bits or fewer."""
    found = simhash_dedup.near_duplicate_groups(_table(spark, root, "documents"))
    return found.select("doc_id", hex64(F.col("fingerprint")).alias("fingerprint"), "component_id")


def target_likeness(spark: SparkSession, root: str) -> DataFrame:
    """How much closer each document is to those labelled as good quality than to the whole corpus; lower is closer."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    good = _table(spark, root, "labels").where("quality = 1").select("doc_id")
    return lm_scoring.score_by_target(marked(docs, good), F.col("marked"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and verdict for every document, from a model that never saw the held-out fifth."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, _table(spark, root, "labels").where(~held_out()))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, from filters that never saw the held-out fifth."""
    docs = _table(spark, root, "documents")
    filters = language_id.fit(docs.where(~held_out()))
    return language_id.identify_language(docs.select("doc_id", "text"), filters).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's BPE tokens, and a digest of the text decoded from them."""
    return digest_tokens(bpe.encode(_table(spark, root, "documents").select("doc_id", "text"), decoded=True))


def digest_tokens(decoded: DataFrame) -> DataFrame:
    """``doc_id`` and the digests of ``ids`` and ``decoded``."""
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes from every document, with sources weighing 5, 2, 1 in turn."""
    return mixing.mix_sources(_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 2,048, with a checksum of each piece."""
    pieces = packing.pack_documents(_table(spark, root, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def best_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.search(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def infilling_digests(spark: SparkSession, root: str) -> DataFrame:
    """Cuts and form of every document rearranged for infilling, with digests of the output and of the text rebuilt from it."""
    return infilling.digests(infilling.source_pieces(infilling.output_pieces(_table(spark, root, "documents"))))
