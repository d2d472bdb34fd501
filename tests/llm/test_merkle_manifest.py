import hashlib
import random

import pytest
from pyspark.sql import functions as F

from offerlens.llm import jobs
from offerlens.llm import merkle_manifest as manifest
from rows import documents, odd_texts


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def root_and_proof(nodes, at):
    """Root of a tree over ``nodes`` and the siblings of one of them, level by level."""
    siblings = []
    while len(nodes) > 1:
        first = at - at % 3
        siblings += nodes[first:at] + nodes[at + 1:first + 3]
        nodes, at = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], at // 3
    return nodes[0], siblings


def expected(leaves):
    """``leaves``: (source, key, leaf) -> per leaf its subroot, the root and all siblings."""
    sources = sorted({s for s, _, _ in leaves}, key=lambda s: (s is not None, (s or "").encode()))
    held = {s: sorted(x[1:] for x in leaves if x[0] == s) for s in sources}
    subroots = [root_and_proof([leaf for _, leaf in held[s]], 0)[0] for s in sources]
    out = {}
    for i, s in enumerate(sources):
        root, above = root_and_proof(subroots, i)
        for at, (key, leaf) in enumerate(held[s]):
            out[s, key] = leaf, subroots[i], root, "".join(root_and_proof([x for _, x in held[s]], at)[1] + above)
    return out


@pytest.mark.parametrize("sizes", [[1], [2], [3, 1, 4], [1, 730, 2187, 30], [5] * 40])
def test_manifest_equals_plain_trees(spark, sizes):
    rng = random.Random(7)
    leaves = [(None if s == 0 else f"s{s}", key, digest(str((s, key)))) for s, n in enumerate(sizes)
              for key in rng.sample(range(10 ** 6), n)]
    rows = [(*leaf, digest("new") if leaf[1] % 2 else None, "x") for leaf in leaves]
    table = spark.createDataFrame(rows, "source string, doc_id long, leaf string, changed string, root string")
    want = expected(leaves)
    got = manifest.merkle_manifest(table).select("*", manifest.siblings().alias("siblings")).collect()
    assert len(got) == len(leaves)
    for row in got:
        assert (row.leaf, row.subroot, row.root, row.siblings) == want[row.source, row.doc_id]
        assert manifest.copied_path(row.leaf, row.proof) == row.root
        assert (row.version_root is None) == (row.changed is None)
    changed = next((r for r in got if r.changed), None)
    if changed:
        new = [(s, k, changed.changed if (s, k) == (changed.source, changed.doc_id) else leaf) for s, k, leaf in leaves]
        assert changed.version_root == next(iter(expected(new).values()))[2]


def test_received_copy(spark):
    texts = odd_texts()
    docs = documents(spark, texts, [None, "b"] * (len(texts) // 2))
    received = F.when(F.col("doc_id") % 3 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    rows = jobs.received_copy_report(docs.withColumn("received", received)).collect()
    for row in rows:
        text = texts[row.doc_id]
        assert row.leaf == row_digest(row.doc_id, [None, "b"][row.doc_id % 2], None, None, text)
        assert row.verified == (row.doc_id % 3 != 0 or "\n" not in (text or ""))
    assert len(rows) == len(texts)


def test_repeated_rows_and_no_rows(spark):
    leaves = spark.createDataFrame([("a", None, "x", None), ("a", None, "x", None), ("a", 1, "y", None)],
                                   "source string, doc_id long, leaf string, changed string")
    assert {r.root for r in manifest.merkle_manifest(leaves).collect()} == {digest("x", "x", "y")}
    assert manifest.merkle_manifest(leaves.limit(0)).collect() == []
