"""The importance draw against a plain restatement, on texts made up for the tests."""

import hashlib
import math
import re
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from loomline.llm import importance_sampling as sampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(text)
    return words, [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


@given(st.lists(st.binary(min_size=1, max_size=300), min_size=1, max_size=8))
@settings(deadline=None, max_examples=60)
def test_checksums_of_spans_equal_crc32(pieces):
    data = np.frombuffer(b"".join(pieces), np.uint8)
    ends = np.cumsum([len(p) for p in pieces])
    starts = ends - [len(p) for p in pieces]
    spans = [(int(s), int(e)) for s in starts for e in ends if s < e]  # overlapping ones too
    found = sampling.span_crcs(data, *np.array(spans).T)
    assert found.tolist() == [zlib.crc32(data[s:e]) for s, e in spans]


def brute(docs, target):
    counts = []
    for texts in ([text for _, text in docs], target):
        n = [0] * 10000
        for text in texts:
            for f in features(text)[1]:
                n[zlib.crc32(f.encode()) % 10000] += 1
        counts.append(n)
    (s, t), (all_s, all_t) = counts, map(sum, counts)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000)))) for b in range(10000)]
    rows = []
    for doc_id, text in docs:
        words, runs = features(text)
        weight = sum(gain[zlib.crc32(f.encode()) % 10000] for f in runs)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(runs), weight, score, None, len(words)])
    fit = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(fit[: len(fit) * 30 // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows), key=str)


def drawn(spark, docs, target):
    # The extra columns clash with names that the operator uses.
    docs = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, rank int, score string").repartition(5)
    target = spark.createDataFrame([(t,) for t in target], "text string")
    out = sampling.resample(docs, target, percent=30)
    return sorted(map(tuple, out.select("doc_id", "n_features", "weight", "score", "rank", "n_words").collect()), key=str)


def test_draw_equals_a_plain_restatement(spark):
    docs = [(i, " ".join(f"W{(i * j) % 37}x, élan{j % i}" for j in range(12 + i % 9))) for i in range(1, 60)]
    docs += [(60, None), (61, ""), (62, " \n"), (63, "z" * 3000 + " Q " + "ab " * 30), (64, "one"), (64, "one"), (None, "lost id")]
    docs += [(65, docs[3][1]), (66, docs[3][1])]
    target = ["W1x élan2 w3x", "q ab ab", None]
    assert drawn(spark, docs, target) == brute(docs, target)


def test_empty_tables_draw_nothing(spark):
    assert drawn(spark, [], ["a b"]) == []
    assert drawn(spark, [(1, "a b c")], [])[0][4] is None


def test_query_draws_a_twentieth(spark, sf0001):
    rows = sampling.documents_like_benchmark(spark, sf0001).collect()
    fit = sum(r.n_words >= 20 for r in rows)
    assert sorted(r.rank for r in rows if r.rank) == list(range(1, fit * 5 // 100 + 1))
