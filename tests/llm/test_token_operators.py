"""Token, chat and vector operators: exact round trips and brute force over small made-up rows."""

import collections
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowlane.llm import chat, packing, token_edits, token_files, vectors
from flowlane.llm.tokens import TextEncoder, default_tokenizer, encoder
from flowlane.session import scratch_path

WORDS = default_tokenizer("word_bpe_49k.json")
PIECES = ["ab", "The", "İx", "don't", " ", "\n", ".", "é", "1", "<|endoftext|>", "<|ENDOFTEXT|>", "ΟΔΟΣ", "\x85", "é", "!!", "漢字"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(PIECES), st.text(max_size=4)), max_size=12))
def test_remembered_words_give_the_tokenizers_ids(parts):
    text = "".join(parts).encode("utf-8", "ignore").decode()
    tokens = encoder(WORDS)
    assert tokens.encode(text).tolist() == tokens.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("split", ["WhitespaceSplit", "Whitespace", "BertPreTokenizer", "Metaspace"])
def test_cased_tokenizers_and_those_that_keep_marks(tmp_path, split):
    from tokenizers import Tokenizer, models, pre_tokenizers

    letters = ["a", "b", "T", "t", "h", "e", ".", ",", "!", "▁", "d", "o", "g"]
    merges = [("T", "h"), ("t", "h"), ("Th", "e"), ("th", "e"), ("g", "."), ("a", "b"), ("▁", "the")]
    vocabulary = {t: i for i, t in enumerate(["?", *letters, *("".join(m) for m in merges)])}
    made = Tokenizer(models.BPE(vocab=vocabulary, merges=merges, unk_token="?"))
    made.pre_tokenizer = getattr(pre_tokenizers, split)()
    made.save(str(tmp_path / "made.json"))
    tokens, rng = TextEncoder(str(tmp_path / "made.json")), random.Random(1)
    for _ in range(300):
        text = "".join(rng.choice(["The", "the", "THE", " ", " ", "dog.", "ab", "!", "\n", ",", "é"]) for _ in range(rng.randint(0, 12)))
        assert tokens.encode(text).tolist() == made.encode(text, add_special_tokens=False).ids


def test_tokenizer_that_keeps_spaces():
    tokens = TextEncoder(os.path.join(os.path.dirname(WORDS), "byte_bpe_50k.json"))
    assert tokens.encode(" a  b\n").tolist() == tokens.tokenizer.encode(" a  b\n", add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=50))
def test_values_survive_encoding(values):
    control, data = token_files.encode_values(np.array(values, np.uint32))
    assert token_files.decode_values(control, data, len(values)).tolist() == values


def _docs(spark):
    rng = random.Random(4)
    texts = [None, "", "word " * 3000] + [" ".join(rng.choice(PIECES) for _ in range(rng.randint(0, 80))) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "x y"), (5, "again")]
    return rows, spark.createDataFrame(rows, "doc_id bigint, text string")


def test_token_files_return_all_ids_in_order(spark):
    rows, docs = _docs(spark)
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(docs, path, WORDS, block_tokens=500)
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    tokens, at = encoder(WORDS), 0
    left = collections.Counter((i, tuple(tokens.encode(t).tolist() + [1])) for i, t in rows)
    for r in got:
        ids = tuple(np.frombuffer(r.token_ids, "<u4").tolist())
        assert r.start == at and r.n_tokens == len(ids)
        at += len(ids)
        left[r.doc_id, ids] -= 1
    assert not +left and len(got) == len(rows)
    order = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert order == sorted(order)


def test_packing_keeps_every_id_once(spark):
    rows, docs = _docs(spark)
    pieces = packing.pack_documents(docs, WORDS, window=64, group_bytes=2000).collect()
    tokens, placed, whole = encoder(WORDS), collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        placed[p.sequence_id].append((p.offset, p.length))
        whole[p.doc_id, p.doc_tokens].append((p.start, np.frombuffer(p.token_ids, "<u4").tolist()))
    for parts in placed.values():
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
    for i, t in rows:
        ids = tokens.encode(t).tolist() + [2]
        assert sum((x for _, x in sorted(whole[i, len(ids)])), []) == ids
    assert packing.pack_documents(docs.limit(0), WORDS).count() == 0


def test_best_fit_takes_the_tightest_window():
    windows, offsets = packing.best_fit([6, 3, 5, 4, 2, 10], 10)
    assert windows[5] == 0 and offsets == [0, 5, 0, 6, 8, 0] and windows[0] == windows[3] and windows[2] == windows[1] == windows[4]


def test_counts_stay_right_under_edits():
    rng, tokens = random.Random(5), encoder(WORDS)
    count = lambda t: len(tokens.encode(t))
    for _ in range(300):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 60)))
        counted = token_edits.CountedText(text, count, 5)
        for _ in range(5):
            a = rng.randint(0, len(text) + 1)
            b, new = a + rng.choice([0, 1, 3, 10]), rng.choice(["", " ", "zz", "q r", "\n."])
            counted.replace(a, b, new)
            text = text[:a] + new + text[b:]
            assert (counted.text(), counted.n_tokens) == (text, count(text))


def test_masked_documents(spark):
    # made-up private data
    rows = [("Mail bo.b@mail.example.com or call 555 123 4567.",), ("at 10.0.0.1 and 10.0.0.1",), ("plain 12",), (None,), ("",)]
    got = token_edits.count_after_edits(spark.createDataFrame(rows, "text string"), WORDS).collect()
    count = lambda t: len(encoder(WORDS).encode(t))
    masked = ["Mail [EMAIL] or call [NUMBER].", "at [ADDRESS] and [ADDRESS]", "plain 12", None, ""]
    assert [(r.n_edits, r.tokens_before, r.n_tokens) for r in got] == [
        (n, count(t), count(m)) for n, (t,), m in zip([2, 2, 0, 0, 0], rows, masked)]


@pytest.mark.parametrize("key", ["AKIA" + "QWERTYUIOPASDFGH", "abcdefabcd" * 4])
def test_keys_without_digits_are_masked(key):
    # made-up keys
    assert token_edits.private_data_edits(f"first line\nthe key {key} is") == [(19, 19 + len(key), "[KEY]")]


def test_chat_round_trip(spark):
    # made-up chat turns with control strings inside
    turns = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", None, "", "é\n\n", "<|", "a\\n"]
    rows = [(c, t, role, text) for c, role in enumerate(["user", "assistant", None, "a\nb\\n<|"]) for t, text in enumerate(turns)]
    rows += [(9, 1, "assistant", "same"), (9, 1, "assistant", "same"), (None, None, "user", "x")]
    got = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")).collect()}
    for c in {r[0] for r in rows}:
        want = [(role or "", text or "") for conv, _, role, text in rows if conv == c]
        assert chat.read_turns(got[c].formatted) == want
        raw = got[c].formatted.encode()
        assert raw.count(b"<|im_start|>") == len(want)
        assert [chat.unescape(raw[s.start: s.end].decode()) for s in got[c].loss] == [t for role, t in want if role == "assistant"]


@pytest.mark.parametrize("block_vectors", [4000, 40])
def test_vector_links_match_brute_force(spark, block_vectors):
    random_ = np.random.default_rng(6)
    base = random_.normal(size=(12, 16))
    points = [(base[i % 12] + random_.normal(size=16) * 0.08).tolist() for i in range(300)] + [base[0].tolist()] * 20 + [(3 * base[0]).tolist()]
    rows = [(i, v, i % 2) for i, v in enumerate(points)]
    rows += [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, points[0], None), (904, [1.0], 0), (905, [None] * 16, 0)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.link_vectors(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"), block_vectors=block_vectors).collect()}
    unit = np.array(points) / np.linalg.norm(points, axis=1, keepdims=True)
    label = np.arange(len(points)) % 2
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(points), dtype=bool)
    of = np.arange(len(points))
    for a, b in np.argwhere(linked):
        of[of == max(of[a], of[b])] = min(of[a], of[b])
    want = {i: (int(linked[i].sum()), int(of[i]), bool(of[i] == i)) for i in range(len(points))}
    assert got == want | {i: (0, i, True) for i in range(900, 906)}


def test_lists_that_many_vectors_probe_are_split(spark):
    rows = [(0, [1.0], i, 1, 0, [0, 1]) for i in range(600)] + [(0, [1.0], i, 1, 1, [1]) for i in range(600, 605)]
    probed = spark.createDataFrame(rows, "label int, vector array<double>, id bigint, copies bigint, own int, near array<int>")
    groups = collections.defaultdict(lambda: ([], []))
    for r in vectors._dealt(probed, 50).collect():
        groups[r.list, r.members, r.queries][r.member].append(r.id)
    assert max(len(side) for group in groups.values() for side in group) < 100
    met = collections.Counter((key[0], q, m) for key, (queries, members) in groups.items() for q in queries for m in members)
    assert len(met) == 600 * 600 + 605 * 5 and set(met.values()) == {1}


def test_vectors_of_every_length_are_linked(spark):
    rows = [(i, [1.0, float(i % 2)], 0) for i in range(6)] + [(i, [1.0, float(i % 2), 0.0], 0) for i in range(6, 10)]
    got = vectors.link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (2, i % 2) if i < 6 else (1, 6 + i % 2) for i in range(10)}
    scaled = [(i, [float(i + 1)] * (2 + i % 2), 0) for i in range(6)]
    got = vectors.link_vectors(spark.createDataFrame(scaled, "vec_id bigint, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (2, i % 2) for i in range(6)}


def test_edits_need_a_tokenizer_that_drops_spaces(spark):
    docs = spark.createDataFrame([("a b",)], "text string")
    with pytest.raises(Exception, match="keeps white space"):
        token_edits.count_after_edits(docs, os.path.join(os.path.dirname(WORDS), "byte_bpe_50k.json")).collect()
