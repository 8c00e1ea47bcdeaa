import random
import re

from pyspark.sql import functions as F
from tests.llm.rows import documents, odd_documents

from tidemark.llm.groups import components
from tidemark.llm.ngram_join import JoinSettings, similarity_classes, without_near_copies


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def classes_by_hand(texts):
    """Compare all pairs; the class is the smallest index that a chain of links reaches."""
    sets = [shingles(t) for t in texts]
    links = [[j for j, y in enumerate(sets) if j != i and x and len(x & y) >= 0.8 * len(x | y)] for i, x in enumerate(sets)]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min([root[i], *(root[j] for j in links[i])]) for i in range(len(texts))]
    return {i: (root[i], len(links[i])) for i in range(len(texts))}


def edited(words, random_, times):
    words = list(words)
    for _ in range(times):
        words[random_.randrange(len(words))] = f"w{random_.randrange(10_000)}"
    return " ".join(words)


def test_classes_equal_all_pairs(spark):
    chance = random.Random(4)
    texts = []
    for _ in range(12):
        base = [f"w{chance.randrange(500)}" for _ in range(150)]
        texts += [edited(base, chance, chance.randrange(6)) for _ in range(8)] + [" ".join(base)] * 2
    texts += ["one two", "one two", "two one", "one", None, "", " "]
    expected = classes_by_hand(texts)
    docs = documents(spark, texts)
    for settings in (JoinSettings(), JoinSettings(block_rows=3, block_shingles=1000)):
        found = {r.doc_id: (r.class_id, r.n_links) for r in similarity_classes(docs, settings).collect()}
        assert found == expected
    kept = without_near_copies(docs)
    assert kept.schema == docs.schema and {r.doc_id for r in kept.collect()} == {r for r, _ in expected.values()}


def test_odd_rows(spark):
    docs = odd_documents(spark).withColumn("class_id", F.lit("clash"))
    rows = similarity_classes(docs).collect()
    same = {7, 8, 11, 99}  # 7 occurs twice; 11 repeats the sentence, with few new shingles
    assert len(rows) == 14 and all((r.class_id == 7) == (r.doc_id in same) for r in rows)
    assert all(r.n_links == (4 if r.doc_id in same else 0) for r in rows)
    assert without_near_copies(docs).columns == docs.columns
    assert similarity_classes(documents(spark, [])).collect() == []


def test_components_of_chains(spark):
    links = [(f"{i:03}", f"{i + 1:03}") for i in range(60) if i != 30] + [("a", "a"), ("b", "c"), ("c", "b")]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a string, b string")).collect()}
    assert found == {f"{i:03}": "000" if i <= 30 else "031" for i in range(61)} | {"b": "b", "c": "b"}
