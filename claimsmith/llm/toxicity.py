"""Toxicity scores from gradient-boosted trees over a few dense features of a text.

A lexicon of telling words and word beginnings is learned from labelled texts
and joined with a short list of common insults. Trees then weigh its density,
its nearness to words that address the reader, capitals, punctuation and
disguised spellings; isotonic regression turns their output into probabilities.
Lexicon, trees and calibration each learn from their own share of the texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.llm.stored import cut_lineage

#: Common insults of English.
INSULTS = ("idiot", "moron", "stupid", "scum", "loser", "trash", "pathetic", "worthless", "disgusting", "dumb", "imbecile", "garbage", "retard", "bastard")
#: Words that address the reader in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine euch tu toi ton ta tes vous votre tú usted ustedes vosotros".split())
#: Signs that stand for letters in disguised spellings.
LOOKALIKES = str.maketrans("013457@$", "oieastas")

MAX_TRAINING_TEXTS = 16_000
MAX_TERMS = 4_000
PREFIX_LENGTHS = (4, 5, 6)
TREES, TREE_DEPTH = 8, 3
THRESHOLD = 0.3
NEAR_WORDS = 6
N_FEATURES = 14

_WORD = re.compile(r"[^\W_]+")
_DISGUISED = re.compile(r"[^\W\d_]+[\d@$*.\-_]+[^\W\d_][\w@$*.\-]*")
_CAPITAL = re.compile("[A-ZÀ-ÖØ-Þ]")
_SPELLED_OUT = re.compile(r"\b[^\W\d_](?:[ .\-_*][^\W\d_]\b){3,}")


def terms(text: Column) -> Column:
    """The distinct words of a text and, marked with *, their beginnings."""
    words = F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+"))
    long = lambda n: F.transform(F.filter(words, lambda w: F.length(w) > n), lambda w: F.concat(F.substring(w, 1, n), F.lit("*")))
    return F.array_distinct(F.flatten(F.array(words, *map(long, PREFIX_LENGTHS))))


def learn_lexicon(texts: DataFrame) -> dict[str, float]:
    """At most MAX_TERMS terms with their log odds of being in a toxic text, from (text, toxic) rows."""
    total = texts.agg(F.sum("toxic"), F.count("*")).first()
    toxic, clean = total[0] or 0, total[1] - (total[0] or 0)
    found = {w: 4.0 for w in INSULTS}
    if not toxic or not clean:
        return found
    counts = texts.select("toxic", F.explode(terms(F.col("text"))).alias("term")).groupBy("term").agg(F.sum("toxic").alias("t"), F.count("*").alias("n"))
    odds = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("n") - F.col("t") + 0.5) / (clean + 1))
    best = (counts.where((F.length("term") > 2) & (F.col("t") >= max(3, toxic // 100))).withColumn("odds", odds).where("odds > 2.5")
            .orderBy(F.desc(F.col("odds") * F.col("t")), "term").limit(MAX_TERMS))
    return found | {r["term"]: min(r["odds"], 8.0) for r in best.select("term", "odds").collect()}


class Features:
    """Turns texts into rows of N_FEATURES numbers, given a lexicon."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon
        self.known: dict[str, float] = {}

    def weight(self, word: str) -> float:
        if (found := self.known.get(word)) is None:
            if len(self.known) > 500_000:
                self.known.clear()
            get = self.lexicon.get
            found = self.known[word] = max([get(word, 0.0), *(get(word[:n] + "*", 0.0) for n in PREFIX_LENGTHS if len(word) > n)])
        return found

    def row(self, text: str) -> list[float]:
        words = _WORD.findall(text.lower())
        size = max(len(words), 1)
        weights = np.fromiter(map(self.weight, words), float, len(words))
        hits = np.flatnonzero(weights)
        addressed = np.array([i for i, w in enumerate(words) if w in SECOND_PERSON]) if not SECOND_PERSON.isdisjoint(words) else np.zeros(0, int)
        near = 0
        if len(hits) and len(addressed):
            at = np.searchsorted(addressed, hits)
            gaps = np.minimum(np.abs(hits - addressed[np.maximum(at - 1, 0)]), np.abs(hits - addressed[np.minimum(at, len(addressed) - 1)]))
            near = int((gaps <= NEAR_WORDS).sum())
        disguised = _DISGUISED.findall(text) + _SPELLED_OUT.findall(text)
        plain = (re.sub(r"[\W_]", "", w.lower().translate(LOOKALIKES)) for w in disguised)
        unmasked = sum(self.weight(w) > 0 for w in plain)
        letters = max(len(text), 1)
        upper = len(_CAPITAL.findall(text))
        strong = weights[hits]
        return [
            np.log1p(len(words)), len(hits) / size, np.log1p(len(hits)), float(strong.max()) if len(hits) else 0.0,
            float(strong.sum()) / size, float(np.log1p(strong.sum())), len({words[i] for i in hits}), len(addressed) / size, near,
            upper / letters, text.count("!") / letters, (text.count("*") + text.count("#") + text.count("$") + text.count("%")) / letters,
            len(disguised) / size, unmasked,
        ]


def with_features(df: DataFrame, lexicon: dict[str, float], text: str = "text") -> DataFrame:
    """`df` with a column `features`; a null text counts as empty."""
    shared = df.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        made = Features(shared.value)
        for texts in batches:
            yield pd.Series([made.row(t or "") for t in texts])

    return df.withColumn("features", array_to_vector(features(F.col(text))))


class ToxicityModel:
    """Lexicon, trees and calibration. Without examples of both kinds there are no trees, and the lexicon decides alone."""

    def __init__(self, lexicon, trees=None, calibration=None):
        self.lexicon, self.trees, self.calibration = lexicon, trees, calibration

    def score(self, df: DataFrame, text: str = "text") -> DataFrame:
        """`df` with a column `score` from 0 to 1; all other columns and rows stay as they are."""
        keep = [F.col("row")[c].alias(c) for c in df.columns if c != "score"]
        scored = with_features(df.select(F.struct("*").alias("row"), F.col(text).alias("text")), self.lexicon)
        if self.trees is None:
            hits = vector_to_array("features")[2]
            return scored.select(*keep, F.least(F.lit(1.0), hits / 2).alias("score"))
        scored = self.trees.transform(scored).withColumn("raw", vector_to_array("probability")[1])
        if self.calibration is None:
            return scored.select(*keep, F.col("raw").alias("score"))
        # The steps of the isotonic fit make many ties; a small share of the trees' own output keeps their order.
        calibrated = self.calibration.transform(scored)
        return calibrated.select(*keep, (F.col("calibrated") * 0.98 + F.col("raw") * 0.02).alias("score"))


def train(examples: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> ToxicityModel:
    """A model from (text, toxic) rows with toxic 0 or 1; repeated texts count once.

    At most about max_texts rows are used, chosen by a hash of the text.
    """
    examples = examples.where("text is not null and toxic is not null").select("text", F.col("toxic").cast("int").alias("toxic"))
    n = examples.count()
    drawn = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000))
    few = cut_lineage(examples.where(drawn < 1_000_000 * min(1.0, max_texts / max(n, 1))).dropDuplicates(["text"]))
    part = F.pmod(F.xxhash64("text"), F.lit(10))
    lexicon = learn_lexicon(few.where(part < 6))
    rest = cut_lineage(with_features(few.where(part >= 6), lexicon).select("features", F.col("toxic").cast("double").alias("label"), part.alias("part")))
    kinds = {(r["fit"], r["label"]) for r in rest.select((F.col("part") < 8).alias("fit"), "label").distinct().collect()}
    if not {(True, 0.0), (True, 1.0)} <= kinds:
        return ToxicityModel(lexicon)
    trees = GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, stepSize=0.4, minInstancesPerNode=5, seed=7).fit(rest.where("part < 8").coalesce(2))
    calibration = None
    if {(False, 0.0), (False, 1.0)} <= kinds:
        held = trees.transform(rest.where("part >= 8")).withColumn("raw", vector_to_array("probability")[1])
        calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated").fit(held.select("raw", "label"))
    # Trees and calibration have learned how far to trust a lexicon on texts it has not seen; now it may learn from all.
    return ToxicityModel(learn_lexicon(few), trees, calibration)


def labelled_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts of the labelled documents that a model may learn from: a quarter, by a hash of the id, is held out."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where("toxic is not null").select("doc_id", "toxic")
    return docs.select("doc_id", "text").join(labels.where(~held_out()), "doc_id").select("text", "toxic")


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def run_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scored = train(labelled_texts(spark, docs, data_dir)).score(docs.select("doc_id", "text"))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
