"""Clean a document corpus for training: drop toxic texts and near copies, cut repeated passages, mix sources, tokenize.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, root)``, where ``docs`` has the
columns of the documents table and ``root`` is the folder with the source tables, and returns the next
step's documents; the last returns tokens.  ``run`` applies them all and keeps
each step's result as Parquet under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import bpe, mixing, simhash_dedup, substring_dedup, toxicity
from barsmith.session import run_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones among them, doesn't reject."""
    model = toxicity.fit(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return toxicity.score_toxicity(docs.select(COLUMNS), model).where("predicted = 0").select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group whose 3-word SimHash fingerprints link at two bits or fewer.

    Rows that share an id are told apart by their texts, and one of equal rows stays.  Rows without an id all stay.
    """
    rows = docs.select(*COLUMNS, F.xxhash64("doc_id", "text").alias("row"))
    known = rows.where("doc_id IS NOT NULL")
    groups = simhash_dedup.near_duplicate_groups(known.select(F.col("row").alias("doc_id"), "text"), shingle=3, max_distance=2)
    members = groups.select(F.col("doc_id").alias("row"), "component_id").distinct().join(known.select("doc_id", "row").distinct(), "row")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "row")).alias("first")).select("first.*")
    kept = known.join(first, ["doc_id", "row"], "left_semi").dropDuplicates(["doc_id", "row"])
    return kept.unionByName(rows.where("doc_id IS NULL")).select(COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the 50-word passages that stand in an earlier one; untouched texts keep their layout.

    Documents of which nothing is left go.
    """
    found = substring_dedup.remove_repeated_passages(docs.select(COLUMNS), window=50)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    found = found.where("n_removed < n_words OR n_removed = 0").withColumn("text", text)
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as the source mix takes it."""
    mixed = mixing.mix_sources(docs, keep=[c for c in COLUMNS if c not in ("doc_id", "source")]).where("copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and whether decoding gives its text back."""
    decoded = bpe.encode(docs.select("doc_id", "source", "text"), decoded=True)
    return decoded.select("doc_id", "source", "ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` under ``root`` and return the last one's result."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = run_folder(spark, "corpus_pipeline")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
