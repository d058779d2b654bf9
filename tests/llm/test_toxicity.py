"""Toxicity scores on invented texts: accuracy on texts that training never saw."""

import random

from claimsmith.llm.toxicity import THRESHOLD, train
from tests.llm.made_up import corpus, empty, table


def labelled(n, seed):
    """Invented clean texts, a fifth of them with made-up insults: one stem with many endings."""
    draw = random.Random(seed)
    rows = []
    for i, text in corpus(n, seed, longest=60):
        words = (text or "").split()
        toxic = i % 5 == 0 and len(words) > 3
        if toxic:
            for _ in range(3):
                words.insert(draw.randrange(len(words)), "grom" + draw.choice("ba ke li mo nu ra".split()) + draw.choice(["", "!", "##"]))
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_unseen_texts(spark):
    schema = "doc_id long, text string, toxic int"
    model = train(spark.createDataFrame(labelled(1500, 1), schema))
    unseen = labelled(300, 99)
    found = {r["doc_id"]: r["score"] for r in model.score(spark.createDataFrame(unseen, schema)).collect()}
    assert all(0 <= s <= 1 for s in found.values())
    wrong = sum((found[i] >= THRESHOLD) != bool(toxic) for i, _, toxic in unseen)
    assert wrong <= 0.05 * len(unseen)


def test_without_examples_the_word_list_decides(spark):
    model = train(spark.createDataFrame([], "text string, toxic int"))
    # Made-up insults.
    rows = [(1, "you idiot, you pathetic moron"), (2, "a fine day"), (3, None), (4, "")]
    scores = {r["doc_id"]: r["score"] for r in model.score(table(spark, rows)).collect()}
    assert scores[1] >= THRESHOLD and scores[2] == scores[3] == scores[4] == 0
    assert model.score(empty(spark)).count() == 0


def test_other_columns_stay(spark):
    """Also those named like columns that the model uses itself."""
    names = ["prediction", "probability", "rawPrediction", "features", "raw", "calibrated", "row"]
    model = train(spark.createDataFrame(labelled(800, 1), "doc_id long, text string, toxic int"))
    df = spark.createDataFrame([(1, "a fine day", *range(len(names)))], "doc_id long, text string, " + ", ".join(f"{n} int" for n in names))
    found = model.score(df)
    assert found.columns == [*df.columns, "score"]
    assert found.select(names).first() == tuple(range(len(names)))
