"""Token alignment against a plain walk over the tokenizers' own output."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from waymark.llm import alignment

# Made up to hold odd white space, special strings, bytes outside the vocabularies and repeats.
TEXTS = [
    "The quick brown fox, it's 2024!", "", None, " ", "  two  spaces ", "tab\t and\n new\n\nline \n x", "line\r\n end \x1c y\x1f z", "<|endoftext|> <s> </s> <unk> <0x0A>",
    "naïve façade Größe 你好，世界 🙂🙃 مرحبا", "a▁b", "nul\x00byte", "wide　space and  more", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "=" * 700 + " " * 50 + "x",
    "The quick brown fox, it's 2024!", "étude ﬁn ½ K",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_groups(files, text):
    """The groups of one text by the tokenizer libraries and a byte-by-byte comparison of ends."""
    import sentencepiece
    from tokenizers import Tokenizer

    from waymark.llm.token_counts import byte_symbols

    if not text:
        return []
    a = Tokenizer.from_file(files[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=files[1])
    value = {c: i for i, c in enumerate(byte_symbols())}
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    a_raw = [bytes(value[c] for c in a.id_to_token(i)) for i in a_ids]
    b_raw = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    whole = (" " + text).encode()
    if b"".join(a_raw) != whole or b"".join(b_raw) != whole:
        return []
    ends = [set(np.cumsum([len(r) for r in raw]).tolist()) for raw in (a_raw, b_raw)]
    groups = {}
    for side, (ids, raw) in enumerate(((a_ids, a_raw), (b_ids, b_raw))):
        at = 0
        for i, r in zip(ids, raw):
            at += len(r)
            groups.setdefault(min(e for e in ends[0] & ends[1] if e >= at), ([], []))[side].append(i)
    return [groups[e] for e in sorted(groups)]


@pytest.mark.parametrize("head_links", [5, 1_000_000])
def test_alignment_equals_plain_walk(spark, files, head_links):
    rng = random.Random(4)
    texts = TEXTS + ["".join(rng.choices("ab \n.'é世1", k=rng.randint(1, 60))) for _ in range(60)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    # "row" clashes with a column of the operator.
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string").coalesce(2)
    groups = {i: plain_groups(files, t) for i, t, _ in rows}
    links = {i: Counter((a, b) for x, y in g for a in x for b in y) for i, g in groups.items()}
    count = Counter(pair for c in links.values() for pair in c)
    best = {a: max(n for (x, _), n in count.items() if x == a) for a, _ in count}
    aligned = alignment.stage(spark, alignment.align_tokens(spark, docs, *files), "test-aligned")
    got = {r.doc_id: r for r in alignment.link_support(spark, aligned, head_links).collect()}
    assert len(got) == len(rows)
    for i, g in groups.items():
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
        assert got[i].groups == text, texts[i]
        assert (got[i].n_a, got[i].n_b, got[i].n_groups) == (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g))
        assert got[i].n_links == sum(links[i].values())
        assert got[i].count_sum == sum(n * count[p] for p, n in links[i].items())
        assert got[i].n_best == sum(n for p, n in links[i].items() if count[p] == best[p[0]])
    if head_links > 5:
        digest = {r.doc_id: r.groups_sha256 for r in alignment.alignment_digest(spark, docs, *files).collect()}
        assert digest[1] == "" and digest[0] == hashlib.sha256(got[0].groups.encode()).hexdigest()


def test_pieces_of_any_size_give_the_same_groups():
    rng = np.random.default_rng(5)
    for piece in (1, 2, 7, 64):
        a, b = (np.unique(np.append(rng.integers(1, 400, 120), 400)) for _ in range(2))
        shared = np.intersect1d(a, b)
        ga, gb = alignment.token_groups(a, b, piece)
        assert ga.tolist() == np.searchsorted(shared, a).tolist() and gb.tolist() == np.searchsorted(shared, b).tolist()


def test_wide_groups_count_each_link(files, monkeypatch):
    """Pairing by distinct ids gives the same links as pairing token by token."""
    texts = [t for t in TEXTS if t]
    plain = alignment.Aligner(*files).align(texts)["links"]
    monkeypatch.setattr(alignment, "WIDE_GROUP", 1)
    for one, other in zip(plain, alignment.Aligner(*files).align(texts)["links"]):
        assert one.tolist() == other.tolist()


def test_remembered_words_take_bounded_memory(files, monkeypatch):
    """Distinct words never stop coming and can be long; frequent ones stay known."""
    monkeypatch.setattr(alignment, "KNOWN_BYTES", 200_000, raising=False)
    rng = random.Random(6)
    bounded = alignment.Aligner(*files)
    for _ in range(12):
        texts = ["often seen " + " ".join("".join(rng.choices("abcdeé", k=400)) for _ in range(5)) for _ in range(10)]  # made-up words
        found = bounded.encode(texts)
        assert sum(len(w) + len(ids) for w, ids in bounded.known.items()) < 400_000
        assert "often" in bounded.known
        assert [x.tolist() for x in found] == [x.tolist() for x in fresh(bounded).encode(texts)]


def fresh(aligner):
    """The same tokenizers without remembered words."""
    other = object.__new__(alignment.Aligner)
    other.__dict__ = aligner.__dict__ | {"known": {}, "held": 0}
    return other


def test_no_documents(spark, files):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.alignment_digest(spark, empty, *files).count() == 0
