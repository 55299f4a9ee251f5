"""Operators on document texts against brute-force versions, over rows built here.

All texts are made up: random words, with copies, edits, insults and notices planted.
"""

import functools
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import cut_repeated_passages, drop_toxic
from hiring_mart.llm.decontamination import contaminated
from hiring_mart.llm.license_scan import scan_licenses
from hiring_mart.llm.packing import pack_documents, plan_sequences
from hiring_mart.llm.repeated_passages import repeated_windows, without_repeats
from hiring_mart.llm.similarity_join import near_duplicates
from hiring_mart.llm.suffix_sort import deep_shallow_order
from hiring_mart.llm.suffix_tree_lm import CONTEXT_COUNT, DEPTH, DIVERGENCE, SMOOTHING, score_texts
from hiring_mart.llm.token_shards import token_shards
from hiring_mart.llm.tokens import PieceEncoder
from hiring_mart.llm.toxicity import score_documents, train
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, id long, n long, length string"
VOCABULARY = os.environ.get("TOKENIZER_DIR", "")


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(["ba", "dor", "é", "lim", "nu", "ste"], k=rng.randint(1, 4))) for _ in range(words))


def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    shared = prose(rng, 90)
    out: list[str | None] = [None, "", " ", "one", "one two", "One  two\n", "\n\t", "0 7 <|endoftext|> x", prose(rng, 6000)]
    for _ in range(12):
        base = prose(rng, rng.randint(30, 200))
        edited = base.split(" ")
        edited[rng.randrange(len(edited))] = "changed"
        out += [base, base, " ".join(edited), f"{prose(rng, 20)} {shared} {prose(rng, 15)}"]
    return dict(enumerate(out, 3))


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns have names that the operators use themselves.
    return spark.createDataFrame([(i, t, "en", 1, 2, "x") for i, t in texts().items()], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(docs, nothing):
    sets = {}
    for i, t in texts().items():
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert found == {i: (len(s), component[i]) for i, s in sets.items()}
    assert near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("group_contexts", [50_000, 1])
def test_repeated_passages(docs, nothing, group_contexts):
    data = {i: (t or "").encode() for i, t in texts().items()}
    seen = Counter(t[k : k + 400] for t in data.values() for k in range(len(t) - 399))
    expected = {}
    for i, t in data.items():
        gone = np.zeros(len(t) + 1, dtype=bool)
        for k in range(len(t) - 399):
            if seen[t[k : k + 400]] > 1:
                gone[k : k + 400] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected[i] = (len(t), len(t) - len(kept), spans, hashlib.sha256(kept).hexdigest())
    rows = without_repeats(docs, group_contexts).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in rows} == expected
    assert without_repeats(nothing).count() == 0


def test_contexts_that_share_ever_less_keep_one_range():
    # Made up: each context leaves the common text one byte later than the one before, then goes its own way.
    base = bytes(random.Random(3).choices(b"abcdefgh", k=700))
    contexts = [base[: 450 + i] + b"%03d" % i + base[453 + i :] for i in range(200)]
    found = repeated_windows(contexts, [300] * 200)
    for i, one in enumerate(found):
        others = {c[k : k + 400] for j, c in enumerate(contexts) if j != i for k in range(301)}
        shared = [k for k in range(301) if contexts[i][k : k + 400] in others]
        assert one == (shared[0], shared[-1])


def test_pipeline_cuts_repeated_runs_of_51_words(spark, nothing):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(1, 6)))
    run, short = [word() for _ in range(51)], [word() for _ in range(50)]
    rows = [(n, [word() for _ in range(30)] + shared + [word() for _ in range(40)]) for n, shared in enumerate([run, run, short, short])]
    rows += [(4, run), (5, ["la"] * 52), (6, ["lo"] * 51), (7, [])]
    seen = Counter(tuple(w[k : k + 51]) for _, w in rows for k in range(len(w) - 50))
    expected = {}
    for n, words in rows:
        gone = {j for k in range(len(words) - 50) if seen[tuple(words[k : k + 51])] > 1 for j in range(k, k + 51)}
        if len(gone) < len(words) or not words:
            expected[n] = [w for j, w in enumerate(words) if j not in gone]
    table = spark.createDataFrame([(n, (" \n" if n % 2 else " ").join(w)) for n, w in rows], "doc_id long, text string")
    assert {r["doc_id"]: r["text"].split() for r in cut_repeated_passages(spark, table, "").collect()} == expected
    assert len(expected[0]) == 70 and len(expected[2]) == 120 and 4 not in expected
    assert cut_repeated_passages(spark, nothing, "").count() == 0


def test_deep_shallow_order():
    rng = random.Random(1)
    for shallow in (8, 96):
        base = bytes(rng.choices(b"ab", k=300))
        strings = [base[: rng.randint(0, 300)] + bytes(rng.choices(b"abc", k=rng.randint(0, 3))) for _ in range(80)]
        assert [strings[i] for i in deep_shallow_order(strings, shallow)] == sorted(strings)


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(file):
    tokenizer = Tokenizer.from_file(os.path.join(VOCABULARY, file))
    some = [t or "" for t in texts().values()] + ["a  b", " a", "a ", "don't 's", "x\n y", "ΑΣ. σΣ", "10 0 007 a0", "a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|><|endoftext|>y z"]
    packed = PieceEncoder(os.path.join(VOCABULARY, file)).encode(some)
    assert [np.frombuffer(p, "<u4").tolist() for p in packed] == [tokenizer.encode(t, add_special_tokens=False).ids for t in some]


def test_packing(docs, nothing):
    rows = pack_documents(docs, capacity=256).collect()
    by_sequence, tokens = {}, 0
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        tokens += r["length"]
    for places in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert {r["doc_id"] for r in rows} == set(texts())
    assert len(by_sequence) <= math.ceil(tokens / 256) + 2
    assert pack_documents(nothing).count() == 0


def test_plan_uses_every_piece():
    counts = {1: 5, 3: 2, 5: 7, 6: 1, 10: 2}
    plan = plan_sequences(counts, 10)
    assert Counter({k: sum(r[2] for r in plan if r[0] == k) for k in counts}) == counts


def test_token_shards_round_trip(docs, nothing, tmp_path):
    path = os.path.join(VOCABULARY, "byte_bpe_50k.json")
    tokenizer, at, expected = Tokenizer.from_file(path), 0, {}
    for i, t in sorted(texts().items()):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], dtype="<u4")
        expected[i] = (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    rows = token_shards(docs, str(tmp_path / "shards"), path).collect()
    assert {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in rows} == expected
    assert token_shards(nothing, str(tmp_path / "none"), path).count() == 0


def test_contaminated(spark, docs, nothing):
    rng = random.Random(9)
    item, other = prose(rng, 40), prose(rng, 25)
    near = item.replace(item.split(" ")[20], "changed", 1)
    planted = [(1, f"{prose(rng, 50)} \"{item}\" {prose(rng, 9)}"), (2, near), (3, prose(rng, 80)), (4, " ".join(item.split(" ")[:15])), (5, None)]
    items = spark.createDataFrame([(7, item), (8, other), (9, None), (10, ""), (None, item)], "item_id long, text string")
    found = contaminated(spark.createDataFrame(planted, "doc_id long, text string"), items)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(1, 7), (2, 7)}
    assert contaminated(nothing, items).count() == 0
    assert contaminated(docs, items.limit(0)).count() == 0


def test_toxicity_on_held_out_rows(spark, nothing):
    rng, rows = random.Random(2), []
    for i in range(500):
        words = prose(rng, rng.randint(20, 60)).split(" ")
        if i % 3 == 0:
            words[rng.randrange(20)] = rng.choice(["idiot", "scum", "moron,"])
        rows.append((i, " ".join(words), "en", int(i % 3 == 0)))
    table = spark.createDataFrame(rows + [(900, None, None, None), (901, "", "de", None)], "doc_id long, text string, lang string, toxic int")
    scores = {r["doc_id"]: r["score"] for r in score_documents(table, train(table.drop("toxic"), table.select("doc_id", "toxic"))).collect()}
    held_out = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 5 == 0]
    assert sum((scores[r[0]] >= 0.5) == bool(r[3]) for r in held_out) >= 0.95 * len(held_out)
    assert len(scores) == 502 and scores[900] == scores[901]
    assert train(nothing, table.select("doc_id", "toxic").limit(0)) is None


def test_language_model_counts_and_probabilities(docs, nothing):
    training = F.col("doc_id") % 3 != 0
    rows = score_texts(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), training).collect()
    words = {i: [*(t or "").encode().lower().split(), None] for i, t in texts().items()}
    counts = Counter(w for i, ws in words.items() if i % 3 for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    for r in rows:
        own = words[r["doc_id"]]
        base = sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
    assert len(rows) == len(words)
    assert score_texts(nothing.select("doc_id", "text"), training).count() == 0


def test_language_model_scores_by_the_longest_context_in_the_tree(spark):
    """Against a tree of dictionaries, whose contexts are tuples of symbols."""
    # What follows "bbbb" depends on the letter before it.
    distant = {900 + i: "".join(random.Random(i).choices(["abbbbc", "dbbbbe"], k=100)) for i in range(6)}
    made_up = {i: t or "" for i, t in texts().items()} | distant
    rows = score_texts(spark.createDataFrame([*made_up.items()], "doc_id long, text string"), F.col("doc_id") % 3 != 0).collect()
    raw = {i: t.encode().lower() for i, t in made_up.items()}
    often = Counter(b for i, t in raw.items() if i % 3 for b in t)
    assert len(often) < 62  # so that every byte seen in training has a symbol of its own
    padded = {i: [10] * DEPTH + [b if b in often else "other" for b in t] + ["end"] for i, t in raw.items()}
    after: dict[tuple, Counter] = {}
    for i, t in padded.items():
        for at in range(DEPTH, len(t)) if i % 3 else ():
            for length in range(DEPTH + 1):
                after.setdefault(tuple(t[at - length : at]), Counter())[t[at]] += 1
    total, others = sum(after[()].values()), 256 - len(often)

    def probability(context: tuple, symbol) -> float:
        if not context:
            return (after[()][symbol] + 1) / (total + 64)
        if not kept(context):
            return probability(context[1:], symbol)
        n = after[context]
        return (n[symbol] + SMOOTHING * probability(context[1:], symbol)) / (sum(n.values()) + SMOOTHING)

    @functools.cache
    def kept(context: tuple) -> bool:
        n = after.get(context, Counter())
        if sum(n.values()) < CONTEXT_COUNT or (len(context) > 1 and not kept(context[1:])):
            return False
        return sum(c * math.log(c / sum(n.values()) / probability(context[1:], x)) for x, c in n.items()) >= DIVERGENCE

    for r in rows:
        t = padded[r["doc_id"]]
        each = [probability(tuple(t[at - DEPTH : at]), t[at]) / (others if t[at] == "other" else 1) for at in range(DEPTH, len(t))]
        assert r["score"] == pytest.approx(sum(map(math.log10, each)))
    assert max(len(c) for c in after if c and kept(c)) == 5


def test_language_model_learns_rare_contexts_in_large_corpora(spark):
    # Made-up text: 24 million bytes of filler around 60 texts in which "qz" always leads to "x".
    filler = spark.range(2400).select(F.col("id").alias("doc_id"), F.repeat(F.lit("lorem ba "), 1111).alias("text"))
    rare = spark.range(5000, 5061).select(F.col("id").alias("doc_id"), F.lit("qzx").alias("text"))
    table, training = filler.union(rare), F.col("doc_id") != 5060
    scores = [
        {r["doc_id"]: r["score"] for r in score_texts(table, training, common_grams=n).where("doc_id >= 5000").collect()} for n in (4_000_000, 5)
    ]
    assert scores[0] == pytest.approx(scores[1])
    # Only the first letter is a surprise.
    assert scores[0][5060] > -7


def test_license_scan(spark, nothing):
    notice = "Licensed under the GNU General Public License, version 3."
    rows = [(1, f"aé {notice} x All rights reserved"), (2, "CC-BY cc by"), (3, None), (4, ""), (5, "reserved rights"), (6, "The MIT License")]
    found = {r["doc_id"]: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        assert found[i]["n_words"] == len(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or ""))
    assert [found[i]["labels"] for i, _ in rows] == ["gpl,gpl-3.0,reserved", "cc-by", "", "", "", "mit"]
    assert [found[i]["base_labels"] for i, _ in rows] == ["gpl,reserved", "cc-by", "", "", "", ""]
    assert (found[1]["n_base"], found[1]["first_word"], found[1]["last_word"]) == (2, 5, 11)
    assert (found[2]["n_base"], found[2]["first_word"], found[2]["last_word"]) == (2, 0, 2)
    assert scan_licenses(nothing).count() == 0


def test_license_notices(spark):
    notices = {
        "// SPDX-License-Identifier: MIT": {"mit"},
        "SPDX-License-Identifier: Apache-2.0": {"apache-2.0"},
        "SPDX-License-Identifier: GPL-3.0-only": {"gpl-3.0"},
        "# SPDX-License-Identifier: MPL-2.0": {"mpl-2.0"},
        "SPDX-License-Identifier: (MIT OR Apache-2.0)": {"mit", "apache-2.0"},
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": {"cc-by-4.0"},
        "Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported": {"cc-by-nc-sa-3.0"},
        "The code is licensed under GPLv3.": {"gpl-3.0"},
        "GNU Lesser General Public License v2.1": {"lgpl-2.1", "gpl"},
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation": {"mit"},
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that": {"bsd"},
        "Wir fahren mit dem Zug.": set(),
    }
    table = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    found = {r["doc_id"]: set(filter(None, r["labels"].split(","))) for r in scan_licenses(table).collect()}
    assert [found[i] for i in range(len(notices))] == list(notices.values())


def test_toxicity_learns_from_every_labelled_document(spark):
    # Made-up texts and labels; "zzslur" and "qqslur" stand for insults. The second one is
    # only in documents behind the first 2,000 toxic ones, in the order of their keys' hashes.
    rng = random.Random(9)
    toxic = [r["id"] for r in spark.range(3200).where("pmod(crc32(cast(cast(id AS string) AS binary)), 5) <> 0").orderBy(F.xxhash64("id")).collect()]
    insults = dict.fromkeys(toxic[:2000], "zzslur") | dict.fromkeys(toxic[2000:], "qqslur")
    rows = [(i, prose(rng, 8) + f" {insults.get(i, 'qqslur')} " + prose(rng, 3), 1) for i in range(3200)]
    rows += [(i, prose(rng, 12), 0) for i in range(3200, 4400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train(table.drop("toxic"), table.select("doc_id", "toxic"))
    held_out = table.where("pmod(crc32(cast(cast(doc_id AS string) AS binary)), 5) = 0").drop("toxic")
    right = [(r["score"] >= 0.5) == (r["doc_id"] < 3200) for r in score_documents(held_out, model).collect()]
    assert len(right) > 800 and sum(right) >= 0.98 * len(right)


def test_toxic_documents_go_without_a_language_column(spark, tmp_path):
    # Made-up texts and labels; "zzslur" stands for an insult.
    rng = random.Random(8)
    rows = [(i, prose(rng, 12) + (" zzslur you zzslur" if i % 2 else "")) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    table.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic").write.parquet(str(tmp_path / "labels.parquet"))
    kept = drop_toxic(spark, table, str(tmp_path))
    assert kept.columns == ["doc_id", "text"]
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) > 140 and sum(i % 2 for i in ids) < 5
