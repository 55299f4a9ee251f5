"""Language identification on made-up texts; the manifest and the prefix trie against brute force."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from hiring_mart.llm.conversation_trie import prefix_trie
from hiring_mart.llm.language_id import identify_languages, learn_languages
from hiring_mart.llm.merkle_manifest import Manifest, leaf_digest, proof_text

SYLLABLES = {"xa": ["tro", "ken", "lis", "va", "dum"], "xb": ["ñe", "ció", "ara", "go", "mi"], "xc": ["ß", "ich", "ung", "pfe", "ver"]}


def invented(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(3)
    langs = [rng.choice(["xa", "xa", "xb", "xc"]) for _ in range(400)]
    rows = [(i, invented(rng, x, rng.choice([8, 60, 900])), x, "s") for i, x in enumerate(langs)]
    rows[1] = (1, rows[1][1].upper() + " 123 !!", *rows[1][2:])
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, closest string")
    model = learn_languages(docs.where("doc_id >= 200"))
    found = {r["doc_id"]: r for r in identify_languages(docs.where("doc_id < 200"), model).collect()}
    assert [found[i]["closest"] for i in range(200)] == langs[:200]
    assert all(0 < r["score"] <= 1 for r in found.values())


def test_languages_of_odd_texts(spark):
    rng = random.Random(4)
    rows = [(i, invented(rng, x, 50), x) for i, x in enumerate(["xa", "xb"] * 20)]
    rows += [(100, None, "xa"), (101, "", "xb"), (102, "12 !? ½", "xb"), (103, "q", None), (104, invented(rng, "xa", 30_000), None)]
    # Half of one language and half of another: neither leads by much.
    rows += [(105, " ".join(invented(rng, x, 5) for x in ["xa", "xb"] * 200), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(docs)
    found = {r["doc_id"]: r for r in identify_languages(docs, model).collect()}
    assert [(found[i]["closest"], found[i]["score"], found[i]["lang"]) for i in (100, 101, 102)] == [(None, 0.0, None)] * 3
    assert found[103]["closest"] == "xa" and found[103]["lang"] is None, "a tie goes to the commoner language and is rejected"
    assert found[104]["lang"] == "xa"
    leads = found[105]["lead"], found[104]["lead"]
    assert leads[0] < leads[1]
    strict = {r["doc_id"]: r["lang"] for r in identify_languages(docs, model, margin=sum(leads) / 2).collect()}
    assert strict[104] == "xa" and strict[105] is None
    nothing = learn_languages(docs.limit(0))
    assert {r["closest"] for r in identify_languages(docs, nothing).collect()} == {None}
    assert identify_languages(docs.limit(0), model).count() == 0


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over some leaves and each leaf's siblings, level by level."""
    places, siblings = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, at in enumerate(places):
            first = at // 8 * 8
            siblings[i] += nodes[first:at] + nodes[at + 1 : first + 8]
            places[i] = at // 8
        nodes = [sha(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], siblings


def test_manifest_matches_brute_force(spark):
    sizes = {None: 9, "": 1, "a": 8, "b": 513, "é": 65, "z": 64, "c": 2, "d": 1, "f": 1, "g": 3}
    keys = random.Random(5).sample(range(-5000, 5000), sum(sizes.values()))
    rows, groups = [], {}
    for group, size in sizes.items():
        groups[group] = sorted(keys.pop() for _ in range(size))
        rows += [(k, group, None if k % 7 == 0 else "é" * (k % 5), "x") for k in groups[group]]
    data = spark.createDataFrame(rows, "id long, part string, value string, tree string").repartition(5)
    manifest = Manifest.build(data, leaf_digest(["id", "value"]), "id", "part")
    text = {r[0]: "-" if r[2] is None else f"{len(r[2].encode())}:{r[2]}" for r in rows}
    leaf = {k: sha(f"{len(str(k))}:{k}", t) for k, t in text.items()}
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf[k] for k in groups[g]]) for g in order}
    root, upper = tree([trees[g][0] for g in order])
    expected = {
        k: (leaf[k], trees[g][0], root, "".join(own + above))
        for g, above in zip(order, upper, strict=True)
        for k, own in zip(groups[g], trees[g][1], strict=True)
    }
    found = manifest.proofs().select("key", "leaf", "subroot", "root", proof_text(F.col("path")).alias("siblings")).collect()
    assert {r["key"]: tuple(r)[1:] for r in found} == expected and len(found) == len(rows)
    assert manifest.root() == root

    # One row changed, one missing, all others as they were.
    changed, missing = groups["b"][100], groups["a"][0]
    claims = data.where(F.col("id") != missing).withColumn("value", F.when(F.col("id") == changed, "other").otherwise(F.col("value")))
    checked = manifest.verify(claims.select(F.col("id").alias("key"), leaf_digest(["id", "value"]).alias("digest"))).collect()
    assert {r["key"] for r in checked if not r["verified"]} == {changed, missing}
    assert all(r["folded_root"] == root for r in checked if r["verified"])


def test_manifest_of_nothing(spark):
    manifest = Manifest.build(spark.createDataFrame([], "id long, part string"), leaf_digest(["id"]), "id", "part")
    assert manifest.root() is None and manifest.proofs().count() == 0


def brute_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    nodes, children = {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    for node in nodes:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved, out = {}, {}, set()
    for node in sorted(nodes, key=len, reverse=True):
        members, below = nodes[node], children.get(node, [])
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[x] for x in below) or 1
        saved[node] = (len(members) - 1) * words + sum(saved[x] for x in below)
        ends = sorted(c for c in members if len(conversations[c]) == len(node))
        parent = min(nodes[node[:-1]]) if node else None
        out.add((min(members), len(node), parent, len(members), len(below), leaves[node], saved[node], sha(",".join(map(str, ends)))))
    return out


def test_trie_matches_brute_force(spark):
    # Made-up chat turns from a small vocabulary, so that many openings are shared.
    rng = random.Random(6)
    turns = [("user", "a b"), ("user", "a  b c\n"), ("assistant", "a b"), ("", ""), ("us", "era b")]
    conversations = {c: rng.choices(turns, weights=[9, 3, 3, 1, 1], k=rng.randint(0, 6)) for c in range(-50, 700)}
    conversations |= {c: [turns[0]] * 3 for c in range(10_000, 19_000)}  # a large group of copies
    conversations[5] = [turns[1]] * 300
    rows = [(c, d or None, *[x or None for x in t], "n") for c, all_ in conversations.items() for d, t in enumerate(all_)]
    rng.shuffle(rows)
    data = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c, t in conversations.items() if not t], "conv_id long")
    found = [tuple(r) for r in prefix_trie(data, ids).collect()]
    expected = brute_trie(conversations)
    assert set(found) == expected and len(found) == len(expected)
    assert prefix_trie(data.limit(0)).count() == 0
