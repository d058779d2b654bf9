"""Preparing a text corpus for language-model training, in stages that each store their result.

Toxic documents go, then lines that recur across documents, then all but one of
each group of near-duplicates. What is left is mixed to target weights and encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.llm.bpe import encode_and_decode, read_tokenizer
from claimsmith.llm.jaccard_join import similar_groups
from claimsmith.llm.line_templates import drop_recurring_lines
from claimsmith.llm.mixing import WORD, mix, word_count
from claimsmith.llm.stored import StoredTable, intermediates_removed
from claimsmith.llm.toxicity import THRESHOLD, labelled_texts, train


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold."""
    model = train(labelled_texts(spark, docs, data_dir))
    return model.score(docs).where(F.col("score") < THRESHOLD).select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that recur in others; n_chars follows the text."""
    return drop_recurring_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, and all documents without any."""
    repeats = similar_groups(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix takes it: one row per whole repetition, and one with its first words for a part.

    Documents without an id, or that share one, are taken each by itself.
    """
    taken = mix(docs.withColumn("size", word_count(F.col("text")))).where("taken > 0")
    part = F.col("taken") % F.col("size")
    copies = F.concat(F.array_repeat(F.lit(0).cast("long"), F.floor(F.col("taken") / F.col("size")).cast("int")), F.when(part > 0, F.array(part)).otherwise(F.array().cast("array<bigint>")))
    rows = taken.withColumn("words", F.explode(copies))
    beginning = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), 1, F.greatest(F.col("words"), F.lit(1)).cast("int")), " ")
    return rows.withColumn("text", F.when(F.col("words") > 0, beginning).otherwise(F.col("text"))).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return encode_and_decode(docs, read_tokenizer())


STAGES = [
    ("toxicity", reject_toxic),
    ("line templates", drop_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of the prepared corpus. Each stage is stored, so a lost executor repeats one stage at most.

    A stage's intermediate data goes as soon as its result is stored, so the disk holds those of one stage only.
    """
    docs, before = spark.read.parquet(f"{data_dir}/documents.parquet"), None
    for _, stage in STAGES[:-1]:
        with intermediates_removed(spark):
            stored = StoredTable(stage(spark, docs, data_dir))
        if before:
            before.remove()
        docs, before = stored.read(), stored
    return STAGES[-1][1](spark, docs, data_dir)
