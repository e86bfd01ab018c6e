"""The prefix tree of rebuilt conversations against plain Python, on turns made up for the tests."""

import hashlib
import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loomline.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(rows):
    """Write all conversations out and walk every beginning."""
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            role, text = role or "", text or ""
            content = hashlib.sha256(f"{len(role)}:{role}:{text}".encode()).digest()
            own[conv].append((turn is not None, turn or 0, content, (role, text)))
    own = {c: [t[3] for t in sorted(turns)] for c, turns in own.items()}
    members = defaultdict(list)
    for c in sorted(own):
        h = zlib.crc32(str(c).encode()) % 4
        rebuilt = tuple(own.get(c - c % 20, [])[:h] + own[c][h:])
        for d in range(len(rebuilt) + 1):
            members[rebuilt[:d]].append((c, d == len(rebuilt)))
    out = {}
    for node in sorted(members, key=len, reverse=True):
        children = [n for n in out if len(n) == len(node) + 1 and n[:-1] == node]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        ends = ",".join(str(c) for c, last in members[node] if last)
        out[node] = (
            members[node][0][0],
            len(node),
            members[node[:-1]][0][0] if node else None,
            len(members[node]),
            len(children),
            sum(out[n][5] for n in children) or 1,
            (len(members[node]) - 1) * words + sum(out[n][6] for n in children),
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return sorted(out.values(), key=str)


def spark_trie(frame):
    conv = F.col("conv_id")
    out = prefix_trie.prefix_trie(frame, conv - conv % 20, F.crc32(conv.cast("string")) % 4)
    return sorted(map(tuple, out.select(COLUMNS).collect()), key=str)


def test_tree_equals_written_out_conversations(spark):
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", f"turn  {t}\n{c % 3 if t > 1 else 0} é") for c in range(45) for t in range(c % 6)]
    rows += [(61, None, None, None), (61, 0, "user", "a b"), (61, 0, "user", "a b"), (61, 0, None, "x"), (62, 3, "user", "")]
    rows += [(None, 0, "user", "lost"), (70, 5, "user", "late " * 500)]
    frame = spark.createDataFrame([(*r, 7, "x") for r in rows], "conv_id long, turn int, role string, text string, depth int, a string")
    assert spark_trie(frame.repartition(4)) == plain_trie(rows)


def test_one_long_conversation_spreads_over_partitions(spark):
    rows = [(1, t, "user", f"{t % 7}") for t in range(300)] + [(20, 0, "user", "0"), (21, 0, "user", "z"), (21, 4, "user", "9")]
    assert spark_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(6)) == plain_trie(rows)


def test_colliding_fingerprints_are_found_and_done_again(spark, monkeypatch):
    class Weak(prefix_trie.Fingerprints):
        """A first attempt under which the order of turns does not count."""

        def __init__(self, attempt=0):
            super().__init__(attempt)
            self.bases = self.bases if attempt else [1, 1]

    monkeypatch.setattr(prefix_trie, "Fingerprints", Weak)
    rows = [(c, t, "user", text) for c, texts in {20: "xyabc", 40: "xybac"}.items() for t, text in enumerate(texts)]
    assert spark_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")) == plain_trie(rows)


@pytest.mark.parametrize("rows", [[], [(None, 1, "user", "x")]])
def test_no_turns_no_nodes(spark, rows):
    assert spark_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")) == []


def test_query_on_odd_rows(spark, odd):
    frame = spark.read.parquet(f"{odd}/conversations.parquet")
    rows = [tuple(r) for r in frame.select("conv_id", "turn", "role", "text").collect()]
    out = prefix_trie.conversation_trie(spark, odd)
    assert out.columns == COLUMNS
    assert sorted(map(tuple, out.collect()), key=str) == plain_trie(rows)
