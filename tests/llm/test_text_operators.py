"""Text operators against brute force, over small rows made up for the tests."""

import collections
import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlane.llm import decontaminate, language, lines, similar, urls
from flowlane.session import checkpoint_root

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _docs(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame(list(zip(ids, texts, ["x"] * len(texts))), "doc_id bigint, text string, block string")


def test_addresses(spark):
    cases = {
        None: ("", "", None, "allow"), "no scheme/casino": ("", "", None, "block"), "": ("", "", None, "allow"),
        "http://A.Example.com/en/x?free=1": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "http://m.www.example.com/en/#a": ("m.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://x.com": ("x.com", "", None, "allow"), "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.net/es/": ("a.net", "/es/", "net/es/", "block"), "http://a.org/casino": ("a.org", "/casino", None, "block"),
        "http://a.org/casinos": ("a.org", "/casinos", None, "allow"), "http://a.org/free-free": ("a.org", "/free-free", None, "allow"),
        "http://a.org/cheap-pills": ("a.org", "/cheap-pills", None, "block"), "http://a.org/window?winter": ("a.org", "/window", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in cases] * 2, "url string, verdict string")
    got = urls.judge_addresses(pages).collect()
    assert len(got) == 2 * len(cases)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == cases
    assert urls.judge_addresses(pages.limit(0)).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_passages_match_brute_force(spark, block_bytes):
    rng = random.Random(1)
    text = lambda n: " ".join(rng.choice("a b C d é 1".split()) for _ in range(n))
    items = [(i, text(rng.randint(0, 6))) for i in range(12)] + [(12, None), (3, "a b")]
    texts = [None, "", "?!", *(text(rng.randint(1, 60)) for _ in range(60)), "zz " * 5000 + "a b"]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontaminate.find_passages(_docs(spark, texts), benchmark, width=4, block_bytes=block_bytes)
    got = {r.doc_id: r for r in found.withColumn("hit", decontaminate.words_hit()).collect()}
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    for i, t in enumerate(texts):
        doc, hit, ids = words(t), set(), set()
        for item, phrase in items:
            phrase = words(phrase)
            for k in range(max(len(phrase) - 3, 1) if phrase else 0):
                window = phrase[k: k + 4]
                for p in range(len(doc) - len(window) + 1):
                    if doc[p: p + len(window)] == window:
                        hit.update(range(p, p + len(window)))
                        ids.add(str(item))
        covered = {w for s in got[i].spans for w in range(s.start, s.end)}
        assert (got[i].n_words, got[i].hit, covered, set(got[i]["items"])) == (len(doc), len(hit), hit, ids)


def _components(texts, width, percent):
    sets = []
    for t in texts:
        w = [x for x in re.split("[\x20\x09-\x0D]+", (t or "").translate(LOWER)) if x]
        sets.append({tuple(w[i: i + width]) for i in range(max(len(w) - width + 1, 1))} if w else set())
    of = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((of[a], of[b]))
                of = [low if x == high else x for x in of]
    return {i: (len(s), of[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("task_shingles", [10**6, 2000])
def test_similar_documents_match_brute_force(spark, task_shingles):
    rng = random.Random(2)
    base = [f"w{i * i % 50}" for i in range(70)]
    texts = [None, " ", "one", "One", "one two"] + [
        " ".join(rng.choice("xyz") if rng.random() < 0.02 else w for w in base[: rng.choice([2, 9, 10, 60, 61, 70])]) for _ in range(250)]
    docs = _docs(spark, texts).unionByName(_docs(spark, ["one"], [None]))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_documents(docs, width=3, percent=90, task_shingles=task_shingles).collect()}
    assert got.pop(None) == (1, None)
    assert got == _components(texts, 3, 90)
    assert similar.similar_documents(docs.limit(0)).count() == 0


def test_similar_sets_have_a_part_in_common_and_others_hardly_ever():
    rng = np.random.default_rng(5)
    for percent in (50, 80, 90):
        for n in [*range(1, 30), 90, 228, 350]:
            common = -(-percent * n // 100)  # as many differences as allowed: all in the larger set, or in both
            both = -(-2 * n * percent // (100 + percent))
            for least, only_a, only_b in ((common, 0, n - common), (both, n - both, n - both)):
                tokens = rng.integers(0, 1 << 64, least + only_a + only_b, dtype=np.uint64)
                a, b = np.sort(tokens[: least + only_a]), np.sort(np.delete(tokens, np.s_[least: least + only_a]))
                assert np.intersect1d(similar.set_parts(a, percent), similar.set_parts(b, percent)).size
    tokens = rng.integers(0, 1 << 64, (200, 300), dtype=np.uint64)
    tokens[:, :90] = tokens[0, :90]
    _, found = np.unique(np.concatenate([similar.set_parts(np.sort(t), 90) for t in tokens]), return_counts=True)
    assert found[found > 1].sum() < 0.02 * found.sum()


def test_similar_documents_match_brute_force_below_the_limit_for_parts(spark):
    rng = random.Random(4)
    texts = [None, "one", "one two"] + [
        " ".join(rng.choice("xyz") if rng.random() < 0.03 else f"w{i * i % 50}" for i in range(rng.choice([9, 10, 60, 70]))) for _ in range(150)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_documents(_docs(spark, texts), width=3, percent=80).collect()}
    assert got == _components(texts, 3, 80)


def test_search_for_similar_documents_stores_little_of_different_ones(spark):
    rng = random.Random(5)
    texts = [" ".join(str(rng.randrange(100_000)) for _ in range(200)) for _ in range(2000)]
    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    before = {f for f in folder.rglob("*") if f.is_file()}
    found = similar.similar_documents(_docs(spark, texts), percent=80).where("doc_id <> component_id").count()
    stored = sum(f.stat().st_size for f in folder.rglob("*") if f.is_file() and f not in before)
    assert found == 0 and stored < sum(map(len, texts)) / 6


def test_passage_of_a_repeated_row_is_found_elsewhere(spark):
    passage = "a b c\nd e f\ng h"
    docs = _docs(spark, [passage, passage, passage + "\nown"], [1, 1, 2])
    got = sorted((r.doc_id, r.text, r.n_deleted) for r in lines.delete_repeated_lines(docs, min_words=8).collect())
    assert got == [(1, passage, 0), (1, passage, 0), (2, "own", 3)]


@pytest.mark.parametrize("text", ["one two", "one two three four"])
def test_only_document_is_shorter_than_a_shingle(spark, text):
    got = similar.similar_documents(_docs(spark, [text]), width=5).collect()
    assert [(r.doc_id, r.n_shingles, r.component_id) for r in got] == [(0, 1, 0)]


def test_repeated_passages_are_deleted_once(spark):
    rng = random.Random(3)
    texts = ["\n".join(rng.choice(["a b c", "d e", "f", "g h i j", "", "k l", "m\tn\to\tp", "  q      r  "]) for _ in range(rng.randint(1, 14))) for _ in range(200)]
    texts += [None, "", "a b c\n" * 30]
    size = lambda line: max(len(line.split()), 1)
    windows = []
    for i, t in enumerate(texts):
        parts = t.split("\n") if t else []
        for a in range(len(parts)):
            for step, stop in ((1, len(parts)), (-1, -1)):
                total = 0
                for b in range(a, stop, step):
                    total += size(parts[b])
                    if total >= 8:
                        low, high = sorted((a, b))
                        windows.append((i, low, high, tuple(parts[low: high + 1])))
                        break
    first, gone = {}, collections.defaultdict(set)
    for i, a, b, content in sorted(windows):
        first.setdefault(content, (i, b))
    for i, a, b, content in windows:
        if first[content][0] != i or a > first[content][1]:
            gone[i].update(range(a, b + 1))
    docs = _docs(spark, texts).withColumn("n_deleted", F.lit(9))
    got = {r.doc_id: (r.text, r.n_deleted) for r in lines.delete_repeated_lines(docs, min_words=8).collect()}
    assert got == {
        i: ("\n".join(x for k, x in enumerate(t.split("\n")) if k not in gone[i]) if t else t, len(gone[i])) for i, t in enumerate(texts)}
    assert lines.delete_repeated_lines(docs.limit(0)).count() == 0


def test_languages_on_held_out_documents(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rows = language.language_report(spark, sf_dir).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").where("lang IS NOT NULL").collect()
    assert len(rows) > 150 and sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows) and sum(r.rejected for r in rows) <= 0.01 * len(rows)
    odd = ["", None, "12 !?", "xqjz vvkq zzxw qqpx jkzv wqxz", docs.where("lang = 'de'").first().text]
    named = [tuple(r) for r in language.name_languages(_docs(spark, odd), language.fit_languages(docs)).orderBy("doc_id").select("lang_pred", "rejected").collect()]
    assert named[:3] == [("und", True)] * 3 and named[3][1] and named[4] == ("de", False)
    nothing = language.fit_languages(docs.where("lang IS NULL"))
    assert language.name_languages(_docs(spark, odd), nothing).where("lang_pred = 'und'").count() == 5


def test_language_of_long_texts_only(spark):
    long = "12. " * 2000 + "der hund und die katze gehen durch den wald " * 1500
    docs = spark.createDataFrame([("de", long), ("en", "the dog and the cat are walking through the wood")], "lang string, text string")
    named = language.name_languages(docs, language.fit_languages(docs)).collect()
    assert {r.lang: r.lang_pred for r in named} == {"de": "de", "en": "en"}
