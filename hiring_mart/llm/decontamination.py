"""Documents that contain benchmark items, word for word or nearly so.

Windows as long as an item slide over each text. Each window has a SimHash
fingerprint of its word shingles; an index over blocks of the items'
fingerprints finds every item within ``RADIUS`` bits, because two fingerprints
that close agree in one block up to ``RADIUS // BLOCKS`` bits. Each candidate is
then checked exactly: shared shingles, weighted by how often they occur, must
be at least ``PERCENT`` of all. Windows without any shingle of any item cannot
pass that check and get no fingerprint.

Words are compared without case and ASCII punctuation. Null and empty texts and
items match nothing. Items are taken in blocks of ``ITEM_BLOCK``, so that what
each task holds is bounded. An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiring_mart.llm.toxicity import _PUNCTUATION
from hiring_mart.llm.words import SHINGLE_WORDS, hashed_words, shingle_hashes
from hiring_mart.llm.work import id_and_text, read_documents
from hiring_mart.sources.tables import table_path

PERCENT = 75
RADIUS = 19
BLOCKS = 4
ITEM_BLOCK = 500
_BITS = 64 // BLOCKS
_MATCHES = "doc_id long, item_id long, first_word long, n_words long, similarity double"


def signs(shingles: np.ndarray) -> np.ndarray:
    """Each hash as 64 votes of +1 or -1."""
    bits = np.unpackbits(shingles.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits.astype(np.int32) * 2 - 1


def fingerprints(votes: np.ndarray) -> np.ndarray:
    """64-bit SimHash fingerprints from summed votes."""
    return np.packbits(votes > 0, axis=1, bitorder="little").view("<u8").ravel()


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Shared weight over all weight, a shingle weighing as often as it occurs."""
    shared = sum((a & b).values())
    return shared / (sum(a.values()) + sum(b.values()) - shared)


class ItemIndex:
    """Fingerprints of some items, findable by any block that differs in few bits."""

    def __init__(self, items: tuple[tuple[int, str], ...]):
        words, at = hashed_words([t.encode().translate(_PUNCTUATION) for _, t in items])
        self.ids = [i for i, _ in items]
        self.words = np.diff(at)
        self.shingles = [shingle_hashes(words[a:b]) for a, b in zip(at, at[1:])]
        self.counts = [Counter(s.tolist()) for s in self.shingles]
        self.known = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.shingles]))
        self.sizes_with: dict[int, set[int]] = defaultdict(set)
        for size, own in zip(self.words.tolist(), self.counts, strict=True):
            for shingle in own:
                self.sizes_with[shingle].add(size)
        prints = [fingerprints(signs(s).sum(axis=0)[None])[0] if len(s) else 0 for s in self.shingles]
        self.prints = np.array(prints, dtype=np.uint64)
        flips = [sum(1 << b for b in c) for n in range(RADIUS // BLOCKS + 1) for c in combinations(range(_BITS), n)]
        self.by_size = {}
        for size in np.unique(self.words[self.words > 0]).tolist():
            own = np.flatnonzero(self.words == size)
            tables = []
            for block in range(BLOCKS):
                values = (self.prints[own] >> np.uint64(_BITS * block)) & np.uint64((1 << _BITS) - 1)
                keys = (values[:, None] ^ np.array(flips, dtype=np.uint64)[None]).ravel()
                order = np.argsort(keys, kind="stable")
                tables.append((keys[order], np.repeat(own, len(flips))[order]))
            self.by_size[size] = tables

    def near(self, prints: np.ndarray, size: int) -> np.ndarray:
        """(window, item) pairs of all items of that size within the radius."""
        found = [np.zeros((0, 2), dtype=np.int64)]
        for block, (keys, items) in enumerate(self.by_size[size]):
            values = (prints >> np.uint64(_BITS * block)) & np.uint64((1 << _BITS) - 1)
            low, high = np.searchsorted(keys, values), np.searchsorted(keys, values, side="right")
            n = high - low
            window = np.repeat(np.arange(len(prints)), n)
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
            found.append(np.stack([window, items[place]], axis=1))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pairs[np.bitwise_count(prints[pairs[:, 0]] ^ self.prints[pairs[:, 1]]) <= RADIUS]

    def matches(self, words: np.ndarray) -> list[tuple[int, int, int, float]]:
        """(item, first word, words, similarity) of the best window for each item that the text contains."""
        best: dict[int, tuple[int, int, float]] = {}
        for width in {min(SHINGLE_WORDS, size) for size in self.by_size if min(SHINGLE_WORDS, size) <= len(words)}:
            shingles = shingle_hashes(words, width)
            known = np.isin(shingles, self.known)
            hits = np.concatenate([[0], np.cumsum(known)])
            sizes = set().union(*(self.sizes_with[x] for x in shingles[known].tolist()))
            sums = None
            for size in sorted(x for x in sizes if min(SHINGLE_WORDS, x) == width):
                n = min(size, len(words))
                span = n - width + 1
                starts = np.flatnonzero(hits[span:] > hits[:-span])
                if sums is None:
                    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(signs(shingles), axis=0, dtype=np.int32)])
                prints = fingerprints(sums[starts + span] - sums[starts])
                for window, item in self.near(prints, size).tolist():
                    first = int(starts[window])
                    alike = weighted_similarity(Counter(shingles[first : first + span].tolist()), self.counts[item])
                    if 100 * alike >= PERCENT and alike > best.get(item, (0, 0, 0.0))[2]:
                        best[item] = (first, n, alike)
        return [(self.ids[item], *found) for item, found in sorted(best.items())]


@lru_cache(maxsize=2)
def item_index(items: tuple[tuple[int, str], ...]) -> ItemIndex:
    """The index of a block of items, built once in each Python worker."""
    return ItemIndex(items)


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it, with the best matching window.

    ``items`` has item_id and text; it is a query set read by the driver, block by block.
    """
    texts = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    blocks: list[DataFrame] = []
    rows = [(r["item_id"], r["text"]) for r in texts.orderBy("item_id", "text").toLocalIterator()]
    for at in range(0, max(1, len(rows)), ITEM_BLOCK):
        some = tuple(rows[at : at + ITEM_BLOCK])

        def search(batches: Iterator[pd.DataFrame], some: tuple = some) -> Iterator[pd.DataFrame]:
            index = item_index(some)
            for batch in batches:
                words, at = hashed_words([t.encode().translate(_PUNCTUATION) for t in batch["text"]])
                spans = list(zip(at, at[1:]))
                suspects = _with_known_shingles(words, at, index)
                out = [(batch["doc_id"].iloc[i], *m) for i in suspects for m in index.matches(words[slice(*spans[i])])]
                yield pd.DataFrame(out, columns=["doc_id", "item_id", "first_word", "n_words", "similarity"])

        blocks.append(id_and_text(docs).mapInPandas(search, _MATCHES))
    return reduce(DataFrame.union, blocks)


def _with_known_shingles(words: np.ndarray, at: np.ndarray, index: ItemIndex) -> list[int]:
    """Texts that have a shingle of some item; all of them if an item is shorter than a shingle."""
    if any(size < SHINGLE_WORDS for size in index.by_size):
        return list(range(len(at) - 1))
    if len(words) < SHINGLE_WORDS or not len(index.known):
        return []
    shingles = shingle_hashes(words)
    short = np.zeros(1 << 20, dtype=bool)
    short[index.known >> np.uint64(44)] = True
    maybe = np.flatnonzero(short[shingles >> np.uint64(44)])
    hits = maybe[np.isin(shingles[maybe], index.known)]
    return np.unique(np.searchsorted(at, hits, side="right") - 1).tolist()


def decontamination_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item found in the documents."""
    return contaminated(read_documents(spark, source_dir), spark.read.parquet(table_path(source_dir, "benchmark")))
