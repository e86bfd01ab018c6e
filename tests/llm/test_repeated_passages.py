"""Removal of repeated passages against brute force, on texts made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from loomline.llm import repeated_passages as passages


def brute(docs):
    """Every 50-byte string of every document, looked up in all documents with a smaller id."""
    data = [(float("inf") if doc_id is None else doc_id, doc_id, (text or "").encode()) for doc_id, text in docs]
    least = {}
    for order, _, text in data:
        for i in range(len(text) - 49):
            least[text[i : i + 50]] = min(order, least.get(text[i : i + 50], order))
    out = []
    for order, doc_id, text in data:
        gone = [False] * len(text)
        for i in range(len(text) - 49):
            if least[text[i : i + 50]] < order:
                gone[i : i + 50] = [True] * 50
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((doc_id, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def found(frame):
    return sorted(
        (
            (r.doc_id, r.n_bytes, sum(s.stop - s.start for s in r.spans), len(r.spans), hashlib.sha256(r.kept).hexdigest())
            for r in passages.remove_repeated_passages(frame).collect()
        ),
        key=str,
    )


def made_up_docs():
    pick = random.Random(3)
    words = ["è", "alpha", "to", "Gamma,", "delta\n", "of", "zeta", "x" * 30]

    def prose(n):
        return " ".join(pick.choice(words) + str(pick.randrange(50)) for _ in range(n))

    shared = [prose(12) for _ in range(4)]
    docs = [(i, prose(pick.randrange(40)) + pick.choice(shared) + prose(9) + pick.choice(["", *shared])) for i in range(60)]
    docs += [(60 + i, docs[i][1]) for i in range(0, 40, 3)]  # exact copies
    docs += [(100 + i, docs[7][1].replace("alpha", "beta", i)) for i in range(6)]  # near copies
    docs += [(7, docs[7][1]), (8, docs[7][1]), (None, docs[5][1]), (None, docs[5][1])]
    docs += [(200, None), (201, ""), (202, "a" * 49), (203, "a" * 400), (204, "b" + "a" * 51 + "c"), (205, ("ab " * 40 + "\n") * 30)]
    return docs + [(206, "é" * 30), (207, "é" * 30), (208, docs[3][1] * 20)]


@pytest.mark.parametrize("block_bytes", [1 << 22, 3000])
def test_removal_equals_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(passages, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(passages, "ANCHOR_BYTES", 3 * block_bytes)
    docs = made_up_docs()
    # The extra columns clash with names that the operator uses.
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, block int, key string")
    assert found(frame.repartition(5)) == brute(docs)


def test_no_documents(spark):
    assert found(spark.createDataFrame([], "doc_id long, text string")) == []


@pytest.mark.parametrize("letters", [1, 2, 26])
def test_suffixes_are_in_order(letters):
    pick = random.Random(letters)
    for size in (1, 2, 70, 900):
        text = bytes(97 + pick.randrange(letters) for _ in range(size))
        text += text[:60] + b"a" * pick.randrange(130) + text[10:80]
        order = passages.suffix_order(np.frombuffer(text, np.uint8))
        beginnings = [text[i : i + 50] for i in order]
        assert sorted(order.tolist()) == list(range(len(text)))
        assert beginnings == sorted(beginnings)


def test_parts_sorted_apart_give_the_same(monkeypatch):
    docs = [d for d in made_up_docs() if d[0] is not None]
    text = [(t or "").encode() for _, t in docs]
    texts = passages.Texts(
        np.frombuffer(b"".join(text), np.uint8), np.cumsum([0, *map(len, text)]), np.array([d for d, _ in docs])
    )
    whole = passages.repeated_windows(texts, passages.windows_of(texts))
    monkeypatch.setattr(passages, "SORT_BYTES", 5000)
    monkeypatch.setattr(passages, "_SLICE", 1000)
    assert whole.any() and np.array_equal(whole, passages.repeated_windows(texts, passages.windows_of(texts)))
