"""Spelling variants, phrases, byte-level BPE and components against brute force over made-up rows."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowlane.llm import bpe, phrases, spelling
from flowlane.llm.components import connected_components
from flowlane.llm.tokens import default_tokenizer

BYTES = default_tokenizer("byte_bpe_50k.json")
PARTS = ["ab", "The", " x", "  ", "\n", "\n ", "'s", "'re", "'", "r", "e", "<|endoftext|>", "<|endof", "text|>", "　", "\x1c", "\xa0",
         "\x85", "漢字", "。", "é", " ", "1", "!!", "​", " hello", " world.\nAnd", "\t", "a" * 40]


def _lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(PARTS), st.text(max_size=4)), max_size=120))
def test_chunked_text_gets_the_tokenizers_ids(parts):
    text = "".join(parts).encode("utf-8", "ignore").decode()
    tokens = bpe.byte_tokenizer(BYTES)
    ids = tokens.encode(text.encode())
    assert np.frombuffer(ids, "<u4").tolist() == tokens.tokenizer.encode(text, add_special_tokens=False).ids
    assert tokens.decode(ids) == text


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 50256), max_size=12))
def test_any_ids_are_decoded_as_by_the_tokenizer(ids):
    tokens = bpe.byte_tokenizer(BYTES)
    assert tokens.decode(np.array(ids, "<u4").tobytes()) == tokens.tokenizer.decode(ids, skip_special_tokens=False)


def test_chunks_depend_on_content_only():
    rng = np.random.default_rng(1)
    shared = rng.integers(97, 123, 1 << 21, dtype=np.uint8)
    a, b = (np.concatenate([rng.integers(97, 123, n, dtype=np.uint8), shared]) for n in (10, 5000))
    ends = [bpe.chunk_ends(x) - len(x) for x in (a, b)]
    ends = [set(x[x > 100 - len(shared)].tolist()) for x in ends]
    assert ends[0] == ends[1] and len(ends[0]) > 4000


def test_tokenizer_without_byte_letters_is_refused():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteTokenizer(default_tokenizer("word_bpe_49k.json"))


def test_encoded_and_decoded_columns(spark):
    texts = [None, "", "The same words. " * 2000, "x" * 300_000, "The same words. " * 2000]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id bigint, text string, token_ids string")
    ids = bpe.encode_texts(docs, BYTES)
    got = {r.doc_id: r for r in bpe.decode_ids(ids, BYTES).collect()}
    tokens = bpe.byte_tokenizer(BYTES).tokenizer
    for i, t in enumerate(texts):
        assert np.frombuffer(got[i].token_ids, "<u4").tolist() == tokens.encode(t or "", add_special_tokens=False).ids
        assert got[i].decoded == (t or "") and got[i].text == t
    assert bpe.decode_ids(bpe.encode_texts(docs.limit(0), BYTES), BYTES).count() == 0


def test_report_holds_both_checksums(spark, small_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    tokens = bpe.byte_tokenizer(BYTES).tokenizer
    for r in bpe.round_trip_report(spark, small_dir).collect():
        ids = tokens.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def _variants(words):
    counts = collections.Counter(words)
    counts = {w: n for w, n in counts.items() if w is not None and n >= 3 and len(w) >= 5}
    letters = sorted(set("".join(counts)))
    near = {}
    for w in counts:
        edits = {w[:i] + w[i + 1:] for i in range(len(w))} | {w[:i] + a + w[i:] for i in range(len(w) + 1) for a in letters}
        edits |= {w[:i] + a + w[i + 1:] for i in range(len(w)) for a in letters}
        near[w] = sorted((x for x in edits if x in counts and x != w), key=lambda x: (-counts[x], x))
    form = {w: near[w][0] if near[w] and counts[near[w][0]] >= 2 * n else None for w, n in counts.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_spelling_variants_match_brute_force(spark):
    rng = random.Random(7)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(3, 8))) for _ in range(150)] + ["aaaaa", "aaaaaa", "z" * 3000]
    rows = [(w,) for w in words for _ in range(int(3 * 2 ** rng.uniform(0, 6)))] + [(None,)] * 5
    frame = spark.createDataFrame(rows, "word string")
    got = spelling.spelling_variants(frame).select("word", "form", "root", "n", "n_near", "form_n").collect()
    want = _variants([r[0] for r in rows])
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert len({root for w, form, root, *_ in want if form and form != root}) > 3  # some chains are longer than one step
    assert spelling.spelling_variants(frame.limit(0)).count() == 0


def test_words_are_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "ÀB-c 1dÉf"), (2, None), (3, ""), (None, "Xy")], "doc_id bigint, text string")
    assert sorted(r.word for r in spelling.words_of(docs).collect()) == ["c", "dÉf", "xy", "Àb"]


def _collocations(rows, least, percent, top):
    f, n = collections.Counter(), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", _lower(text)):
            w = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(w)
            for k in (1, 2, 3):
                f.update((lang, *w[i: i + k]) for i in range(len(w) - k + 1))
    longer = collections.Counter()
    for p, a in f.items():
        if len(p) == 4 and a >= least:
            for q in (p[:3], (p[0], *p[2:])):
                longer[q] = max(longer[q], a)
    found = collections.defaultdict(list)
    for p, a in f.items():
        if len(p) > 2 and a >= least and not (longer[p] and 100 * longer[p] >= percent * a):
            cuts = [(f[p[: k + 1]], f[(p[0], *p[k + 1:])]) for k in range(1, len(p) - 1)]
            s, k = min((10**6 * a * a // (x * y), k) for k, (x, y) in enumerate(cuts))
            found[p[0]].append((-s, -a, " ".join(p[1:]).encode(), *cuts[k]))
    return sorted((lang, i + 1, p.decode(), -a, x, y, n[lang], -s) for lang, v in found.items() for i, (s, a, p, x, y) in enumerate(sorted(v)[:top]))


@pytest.mark.parametrize("sample, count", [(0.25, 2), (1e-9, 2), (1.0, 1)])
def test_collocations_match_brute_force(spark, sample, count):
    """Also where the sample proposes nothing, so that every phrase comes from the border."""
    rng = random.Random(3)
    vocabulary = ["new", "York", "city", "of", "the", "é", "É", "a-b", "state", "c.d", "\t", ",", "\n", "x!"]
    rows = [(rng.choice(["en", "en", "fr", "", None]), " ".join(rng.choice(vocabulary[: rng.choice([3, 14])]) for _ in range(rng.randint(0, 60)))) for _ in range(300)]
    rows += [("de", None), ("en", ""), ("en", "new york " * 3000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, word int")
    got = sorted(tuple(r) for r in phrases.collocations(docs, top=40, sample=sample, sample_count=count).collect())
    assert got == _collocations(rows, 10, 50, 40)


def test_scores_are_exact_beyond_64_bits(spark):
    a, b, c = 10**14 + 3, 3 * 10**14 + 1, 7 * 10**14 - 1
    row = spark.createDataFrame([(a, b, c)], "a bigint, b bigint, c bigint").select(phrases._score(F.col("a"), F.col("b"), F.col("c")))
    assert row.first()[0] == 10**6 * a * a // (b * c)


def test_no_documents_have_no_collocations(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_long_path_is_one_component(spark):
    order = list(range(1000))
    random.Random(1).shuffle(order)
    edges = [*zip(order, order[1:]), (2000, 2001), (2001, 2000), (3000, 3000)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(1000)}, 2000: 2000, 2001: 2000}
