"""The Merkle manifest against one built leaf by leaf in Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tidewater.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root and, for every leaf, its siblings from the bottom up as (before, after)."""
    paths = [[] for _ in leaves]
    nodes = [(x, [i]) for i, x in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for k in range(0, len(nodes), 2):
            pair = nodes[k : k + 2]
            for own, (_, below) in enumerate(pair):
                for i in below:
                    other = pair[1 - own][0] if len(pair) == 2 else ""
                    paths[i].append((other, "") if own else ("", other))
            above.append((h(*(d for d, _ in pair)), [i for _, below in pair for i in below]))
        nodes = above
    return nodes[0][0], paths


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3, None: 1}, {None: 2, "b": 65, "a": 1, "é": 200, "": 7}])
def test_proofs_equal_a_tree_built_leaf_by_leaf(spark, sizes):
    rows = [(g, i, f"{g} {i}") for g, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows[::-1], "lang string, tree long, digest string")
    got = manifest.merkle_proofs(docs, manifest.digest(F.col("digest")), F.col("lang"), F.col("tree"), text=F.col("digest"))
    got = got.select("*", manifest.folded(F.col("leaf"), F.col("path")).alias("folded"), manifest.siblings_digest(F.col("path")).alias("proof")).collect()
    ordered = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    subtrees = {g: tree([h(f"{g} {i}") for i in range(sizes[g])]) for g in ordered}
    root, tops = tree([subtrees[g][0] for g in ordered])
    want = {
        f"{g} {i}": (subtrees[g][0], root, subtrees[g][1][i] + tops[k])
        for k, g in enumerate(ordered)
        for i in range(sizes[g])
    }
    assert {r.text: (r.subroot, r.root, [(s.before, s.after) for s in r.path]) for r in got} == want
    assert len(got) == len(rows)
    assert all(r.folded == root and r.proof == h(*(a + b for a, b in want[r.text][2])) for r in got)


def test_changed_rows_fail_and_odd_rows_have_a_place(spark, scratch):
    texts = [None, "", "word " * 50_000, "é\n", "same", "same"]
    rows = [(i, texts[i % 6], ["en", None, "de"][i % 3], None if i % 5 == 0 else "web", None if i % 4 == 0 else i) for i in range(90)]
    rows.append((3, *rows[3][1:]))  # a repeated row
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    got = manifest.corpus_manifest(spark, scratch).collect()
    assert len(got) == len(rows) and len({r.root for r in got}) == 1
    import zlib

    changed = {i for i in range(90) if zlib.crc32(str(i).encode()) % 7 == 0 and i % 4}
    assert changed and {r.doc_id for r in got if not r.verified} == changed

    def field(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    leaves = {r[0]: h(*map(field, (r[0], r[3], r[2], r[4], r[1]))) for r in rows}
    assert all(r.leaf == leaves[r.doc_id] for r in got)


def test_an_empty_table_has_no_proofs(spark):
    docs = spark.createDataFrame([], "lang string, doc_id long")
    assert manifest.merkle_proofs(docs, F.lit("x"), F.col("lang"), F.col("doc_id")).count() == 0
