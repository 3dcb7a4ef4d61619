"""Dataset manifests, filter audits and source mixes on small invented rows, against plain Python."""

import itertools
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from wattgap.llm import filter_audit, manifest, mixing

DOCS = "doc_id long, text string, lang string, source string, size string, place string"  # the last two clash with inner names
SPACES = " \t\n\v\f\r"


def digest_of(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def climb(nodes):
    """The top of a list of nodes, and for each the digests of its siblings on the way up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            proofs[i] += nodes[place ^ 1 : (place ^ 1) + 1]
            at[i] = place // 2
        nodes = [digest_of(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


def proven_in_python(rows):
    trees = defaultdict(list)
    for group, order, leaf in rows:
        trees[group].append((order is not None, order, leaf))
    names = sorted(trees, key=lambda g: (g is not None, (g or "").encode()))
    grown = {g: climb([leaf for *_, leaf in sorted(trees[g])]) for g in names}
    root, above = climb([grown[g][0] for g in names])
    return sorted(
        (leaf, grown[g][0], root, tuple(proof + up))
        for g, up in zip(names, above)
        for (*_, leaf), proof in zip(sorted(trees[g]), grown[g][1])
    )


def test_manifest_proves_every_row(spark):
    sizes = {None: 3, "": 1, "de": 2, "en": 9000, "fr": 4097, "é": 7}  # two of them need several blocks
    rows = [(g, i % 4000, digest_of(str(g), str(i))) for g, n in sizes.items() for i in range(n)]
    rows += [("de", None, "x"), ("de", None, "x"), ("de", 0, "y")]
    leaves = spark.createDataFrame(rows, "lang string, at long, leaf string").withColumns({c: F.lit(1) for c in ("root", "place", "digest")})
    proven = manifest.dataset_manifest(leaves.repartition(7), group="lang", order="at", digest="leaf")
    assert proven.columns == ["lang", "at", "leaf", "place", "digest", "subroot", "root", "proof"]
    found = proven.select("*", manifest.proven_root(F.col("leaf"), F.col("proof")).alias("led_to")).collect()
    assert all(r["led_to"] == r["root"] for r in found)
    siblings = lambda proof: tuple(step[1:] for step in proof if step != "-")
    assert sorted((r["leaf"], r["subroot"], r["root"], siblings(r["proof"])) for r in found) == proven_in_python(rows)


def test_manifest_of_few_rows(spark):
    leaf = digest_of("x")
    leaves = spark.createDataFrame([("en", 1, leaf)], "lang string, at long, leaf string")
    only = manifest.dataset_manifest(leaves, "lang", "at", "leaf").first()
    assert (only["subroot"], only["root"], only["proof"]) == (leaf, leaf, [])
    assert manifest.dataset_manifest(leaves.where("at > 1"), "lang", "at", "leaf").collect() == []


def test_record_digest_keeps_fields_apart(spark):
    fields = manifest.record_digest(F.lit(12), F.lit("é"), F.lit(None), F.lit(""))
    assert spark.range(1).select(fields).first()[0] == digest_of("2:12", "2:é", "-", "0:")


def words_of(text):
    return [w for w in re.split(f"[{SPACES}]+", text or "") if w]


def invented_documents(n, seed):
    """Random texts, copies and odd rows; all made up for the test."""
    pick = random.Random(seed)
    texts = [None, "", "A B C $", "x " * 60] + [
        " ".join(pick.choice(["aa", "b#", "CC", "d d", "e", str(i)]) for i in range(pick.randrange(120))) for _ in range(n // 2)
    ]
    rows = [(i, pick.choice(texts), None, pick.choice([None, "", "s1", "s2", "é"]), "7", None) for i in range(n)]
    return rows + rows[:3] + [(None, "", None, "s1", None, None), (None, "x", None, None, None, None)] * 2


def audit_in_python(rows, labels):
    first = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    failed = []
    for doc_id, text, _, source, *_ in rows:
        text, words = text or "", words_of(text)
        fails = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": doc_id is not None and doc_id > first[text],
        }
        failed.append((source or "", {f for f in fails if fails[f]}, *labels.get(doc_id, (0, 0))))
    table, shares = {}, Counter()
    for order in itertools.permutations("ABCDE"):
        for part in {source or "" for *_, source, _, _ in rows}:
            left = [x for x in failed if x[0] == part]
            for step, own in enumerate(order):
                gone = [x for x in left if own in x[1]]
                left = [x for x in left if own not in x[1]]
                fails = [x for x in failed if x[0] == part and own in x[1]]
                shares[part, own] += len(gone)
                table[part, "".join(order), step + 1] = [
                    len(left), len(gone), len(fails) - len(gone), sum(x[1] == {own} for x in fails),
                    sum(x[2] == 1 for x in gone), sum(x[3] == 1 for x in gone),
                ]
    return {(part, order, step): (*row, shares[part, order[step - 1]]) for (part, order, step), row in table.items()}


def test_filter_audit_counts_every_order(spark):
    rows = invented_documents(300, seed=5)
    labels = {i: (i % 2, i % 3 % 2) for i in range(0, 300, 2)} | {1: (None, 1)}
    known = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.audit(spark.createDataFrame(rows, DOCS).repartition(5), known).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == audit_in_python(rows, labels)
    assert len(found) == 4 * 600
    assert filter_audit.audit(spark.createDataFrame([], DOCS), known).collect() == []


def test_sketch_keeps_every_repeat(spark):
    rows = spark.range(40_000).select(F.when(F.col("id") % 10 == 0, F.col("id") % 1000).otherwise(F.col("id")).cast("string").alias("d"))
    repeated = rows.groupBy("d").count().where("count > 1").drop("count")
    for counters, most in ((1 << 15, 40_000), (None, 6_000)):
        kept = filter_audit.possible_repeats(rows, "d", counters)
        assert kept.count() <= most
        assert kept.join(repeated, "d", "left_semi").count() == rows.join(repeated, "d", "left_semi").count()


def targets_in_python(sizes):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    target, left, free = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-6 and free:
        whole = sum(weight[s] for s in free)
        target |= {s: target[s] + left * weight[s] / whole for s in free}
        left = sum(max(0.0, target[s] - 3 * sizes[s]) for s in free)
        target |= {s: min(target[s], 3.0 * sizes[s]) for s in free}
        free = {s for s in free if target[s] < 3 * sizes[s]}
    return target


def test_mix_meets_the_targets(spark):
    rows = invented_documents(400, seed=8) + [(1000 + i, "w " * 9, None, "tiny", None, None) for i in range(5)]
    docs = spark.createDataFrame(rows, DOCS)
    found = mixing.mix(docs.repartition(5)).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, mixing.mix(docs.repartition(3)).collect()))
    assert sorted((r["doc_id"] or -1, r["size"]) for r in found) == sorted((r[0] or -1, len(words_of(r[1]))) for r in rows)
    sizes = Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += len(words_of(text))
    by_target = defaultdict(list)
    for r in found:
        by_target[r["source_size"], round(r["target"], 3)].append(r)
        assert 0 <= r["taken"] <= 3 * r["size"]
    assert set(by_target) == {(sizes[s], round(t, 3)) for s, t in targets_in_python(sizes).items()}
    for (size, target), taken in by_target.items():
        assert target - 1 < sum(r["taken"] for r in taken) <= target
        whole = int(target // size)  # complete rounds come first, and one document at most is cut
        assert all(r["taken"] >= whole * r["size"] for r in taken)
        assert sum(r["taken"] not in (whole * r["size"], (whole + 1) * r["size"]) for r in taken) <= 1


def test_mix_prefers_quality(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"), F.when(F.col("id") % 4 == 0, "b").otherwise("a").alias("source"))
    better = F.when(F.col("doc_id") % 8 < 4, 4.0).otherwise(1.0)
    taken = mixing.mix(docs, quality=better).where("source_size = 30000").groupBy(F.col("doc_id") % 8 < 4).sum("taken").collect()
    taken = dict(map(tuple, taken))
    assert taken[True] > 1.5 * taken[False] > 0


def test_mix_of_nothing(spark):
    assert mixing.mix(spark.createDataFrame([], DOCS)).collect() == []
    assert [tuple(r) for r in mixing.mix(spark.createDataFrame([(1, None, None, None, None, None)], DOCS)).collect()] == [(1, 0, 0, 0.0, 0)]
