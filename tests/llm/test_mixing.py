"""Targets and words taken by the source mix."""

from collections import Counter

from claimsmith.llm.mixing import mix, word_count
from corpus_pipeline import mix_sources


def filled(sizes, weights, total, most):
    """Shares by weight; what exceeds a maximum goes to the others, again and again."""
    targets, full = {}, set()
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        open_weight = sum(weights[s] for s in sizes if s not in full)
        targets = {s: most * sizes[s] if s in full else rest * weights[s] / open_weight for s in sizes}
        above = {s for s in sizes if s not in full and targets[s] > most * sizes[s]}
        if not above:
            return targets
        full |= above


def test_targets_and_words_taken(spark):
    rows = [(i, [None, "b", "a", "B", "é"][i % 5 if i % 3 else 2], (i * 7919) % 50) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = mix(df).collect()
    sizes = {}
    for _, source, size in rows:
        sizes[source] = sizes.get(source, 0) + size
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = filled(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()), 2)
    assert len(found) == len(rows)
    for source, target in targets.items():
        own = [r for r in found if r["source"] == source]
        assert all(abs(r["target"] - target) < 1e-6 * max(target, 1) and r["source_size"] == sizes[source] for r in own)
        assert abs(sum(r["taken"] for r in own) - target) <= 1
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in found)
    assert sorted(map(str, mix(df.repartition(3)).collect())) == sorted(map(str, found))


def test_targets_just_below_whole_repetitions(spark):
    """A source whose target lies less than half a word below one or two times its size is still taken."""
    for share in (0.995, 0.996, 1.0, 1.995, 1.999, 2.0):
        rows = [(i, "a", 10) for i in range(10)]
        found = mix(spark.createDataFrame(rows, "doc_id long, source string, size long"), share=share).collect()
        assert abs(sum(r["taken"] for r in found) - 100 * share) <= 1
        assert all(r["taken"] <= 20 for r in found)


def test_clashing_columns_keep_their_values(spark):
    names = ["weight", "room", "bin", "draw", "more", "row", "epochs", "extra", "last_bin", "level", "target"]
    rows = [(i, "ab"[i % 2], i, *range(len(names))) for i in range(20)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long, " + ", ".join(f"{n} int" for n in names))
    plain = {r["doc_id"]: r["taken"] for r in mix(df.select("doc_id", "source", "size")).collect()}
    for r in mix(df).collect():
        assert r["taken"] == plain[r["doc_id"]]
        assert [r[n] for n in names[:-1]] == list(range(len(names) - 1))


def test_without_words_or_rows(spark):
    schema = "doc_id long, source string, size long"
    assert [r["taken"] for r in mix(spark.createDataFrame([(1, "a", 0), (2, None, 0)], schema)).collect()] == [0, 0]
    assert mix(spark.createDataFrame([], schema)).count() == 0


def test_word_count(spark):
    texts = spark.createDataFrame([(None,), ("",), (" \t",), ("a  b\n\x1c c　d",)], "text string")
    assert [r[0] for r in texts.select(word_count(texts["text"])).collect()] == [0, 0, 0, 4]


def test_documents_without_an_id_or_with_a_shared_one(spark):
    rows = [([None, 7, i][i % 3], " ".join([f"w{i}"] * (i % 9 + 1)), "en", "ab"[i % 2], 0) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = mix_sources(spark, docs, "").collect()
    words = Counter(w for r in found for w in r["text"].split())
    sizes = {f"w{i}": i % 9 + 1 for i in range(120)}
    ids = {f"w{i}": r[0] for i, r in enumerate(rows)}
    assert abs(words.total() - 1.5 * sum(sizes.values())) <= 2
    assert all(words[w] <= 2 * n for w, n in sizes.items())
    assert all(r["doc_id"] == ids[r["text"].split()[0]] for r in found)
    # Source "a" is taken twice as a whole.
    assert all(words[f"w{i}"] == 2 * sizes[f"w{i}"] for i in range(0, 120, 2))
