"""Benchmark passages in documents, found by Wu-Manber multi-pattern search.

Every window of consecutive benchmark words is a search string over normalised
text. The last bytes of the text under the search position (a block) look up a
shift table that says how far the search can advance without missing any
string. Where the shift is 0, the block's bucket names the strings that may end
there, and comparing them with the text settles it. The text of a slice is
searched in many places at once: each lane advances by its own shifts.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import add_columns, byte_table, flat_bytes, per_text, split_words

BLOCK = 8
TABLE_BITS = 18
LANE_BYTES = 512
#: Search strings are held in every task: benchmarks beyond this many bytes of
#: text are searched in several passes, each with its own tables.
PASS_BYTES = 8 << 20

WORD_BYTES = byte_table(lambda b: 48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def normalised(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as ``" word word word "`` one after the other, the offset of
    each, and the number of its words."""
    data, offsets = flat_bytes(texts, before=" ")
    mapped, starts, ends = split_words(data, WORD_BYTES)
    counts = np.diff(per_text(starts, offsets))
    # Keep word bytes, the one byte before each word and one at each text's end.
    keep = mapped != 0
    keep[starts - 1] = True
    keep[offsets[1:] - 1] = True
    kept = np.where(mapped == 0, np.uint8(32), mapped)[keep]
    before = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(np.add.reduceat(keep, offsets[:-1], dtype=np.int64) if len(texts) else [], out=before[1:])
    return kept, before, counts


class Matcher:
    """Wu-Manber tables for a set of byte strings of similar length."""

    def __init__(self, strings: list[bytes]):
        self.strings = strings
        self.shortest = min(map(len, strings))
        self.block = min(BLOCK, self.shortest)
        heads = np.frombuffer(b"".join(s[:self.shortest] for s in strings), np.uint8).reshape(len(strings), -1)
        self.shift = np.full(1 << TABLE_BITS, self.shortest - self.block + 1, np.int64)
        for end in range(self.block, self.shortest + 1):
            slot = self._slots(self._blocks(heads[:, end - self.block:end]))
            np.minimum.at(self.shift, slot, self.shortest - end)
        suffix = self._blocks(heads[:, self.shortest - self.block:])
        order = np.argsort(suffix, kind="stable")
        self.suffixes, self.order = suffix[order], order

    def _blocks(self, rows: np.ndarray) -> np.ndarray:
        wide = np.zeros((len(rows), 8), np.uint8)
        wide[:, :self.block] = rows
        return wide.view("<u8").ravel()

    @staticmethod
    def _slots(blocks: np.ndarray) -> np.ndarray:
        return (blocks * _SPREAD >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def occurrences(self, text: np.ndarray) -> list[tuple[int, int]]:
        """(position, string's index) of every occurrence in ``text``."""
        if len(text) < self.shortest:
            return []
        raw = text.tobytes()
        # The 8 bytes from every position on; a shorter block masks the rest.
        every = np.ndarray((len(text),), "<u8", raw + bytes(8), strides=(1,))
        mask = np.uint64((1 << 8 * self.block) - 1)
        at = np.arange(self.shortest, len(text) + 1, LANE_BYTES)  # ends of a window's first part
        stop = np.append(at[1:], len(text) + 1)
        found = []
        while len(at):
            blocks = every[at - self.block] & mask
            step = self.shift[self._slots(blocks)]
            hit = step == 0
            if hit.any():
                found.append((at[hit], blocks[hit]))
            at = at + np.maximum(step, 1)
            more = at < stop
            at, stop = at[more], stop[more]
        out = []
        for ends, blocks in found:
            low, high = (np.searchsorted(self.suffixes, blocks, side) for side in ("left", "right"))
            for end, i, j in zip(*(x[low < high].tolist() for x in (ends, low, high))):
                for k in self.order[i:j].tolist():
                    if raw.startswith(self.strings[k], end - self.shortest):
                        out.append((end - self.shortest, k))
        return out


def windows(items: list[tuple[str, str]], width: int) -> dict[bytes, list[int]]:
    """Every window of ``width`` words, between spaces, and the items that have it.
    An item with fewer words, but not none, is one window."""
    texts, offsets, counts = normalised(pa.array([t for _, t in items], pa.string()))
    out = defaultdict(list)
    for i in np.flatnonzero(counts).tolist():
        words = texts[offsets[i]:offsets[i + 1]].tobytes().split()
        for k in range(max(1, len(words) - width + 1)):
            owners = out[b" %s " % b" ".join(words[k:k + width])]
            if not owners or owners[-1] != i:
                owners.append(i)
    return out


def matchers(strings: list[bytes]) -> list[tuple[Matcher, list[int]]]:
    """One matcher for each power of two of length, so that a short string
    doesn't shorten the shifts of the others; with the strings' indexes."""
    by_length = defaultdict(list)
    for i, s in enumerate(strings):
        by_length[len(s).bit_length()].append(i)
    return [(Matcher([strings[i] for i in own]), own) for _, own in sorted(by_length.items())]


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def _search(held, width: int, text_column: str, columns: tuple[str, str, str]):
    """Adds what one pass finds to the word ranges and items of the passes before."""
    def make():
        items = held.value
        grams = windows(items, width)
        owners, words = list(grams.values()), [s.count(b" ") - 1 for s in grams]
        tables = matchers(list(grams))

        def compute(batch: pa.RecordBatch) -> list:
            text, offsets, counts = normalised(batch.column(text_column))
            ranges, names = (batch.column(c).to_pylist() for c in columns[1:])
            spaces = np.flatnonzero(text == 32)
            first = np.searchsorted(spaces, offsets)
            found = defaultdict(list)
            for matcher, own in tables:
                for at, k in matcher.occurrences(text):
                    found[int(np.searchsorted(offsets, at, "right")) - 1].append((at, own[k]))
            for row, matches in found.items():
                at = np.searchsorted(spaces, [p for p, _ in matches]) - first[row]
                new = [(int(w), int(w) + words[k]) for w, (_, k) in zip(at, matches)]
                old = list(zip(ranges[row][0::2], ranges[row][1::2]))
                ranges[row] = [x for r in _merged(old + new) for x in r]
                names[row] = sorted({*names[row], *(items[i][0] for _, k in matches for i in owners[k])} - {None})
            return [pa.array(counts, pa.int64()), pa.array(ranges, pa.list_(pa.int64())), pa.array(names, pa.list_(pa.string()))]
        return compute
    return make


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10, text_column: str = "text",
                            item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside any occurrence of a
    benchmark window), ``hit_words`` (their ranges: start, end, start, end, in
    words, ends exclusive) and ``items`` (ids of the items found, as sorted text).

    A window is ``width`` consecutive words of an item; a shorter item is one
    window, one without words none. Words are runs of digits, letters A-Z in
    either case and all characters beyond ASCII. Null and empty texts have no
    words and no hits; an empty benchmark gives none either. Items without an id
    count as hits but aren't named. Columns of ``docs`` with these names are
    replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_column).cast("string").alias("id"), F.col(item_text_column).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-total // PASS_BYTES) or 1
    added = ("n_words", "hit_words", "items")
    out = docs.drop("n_words", "n_hit", "hit_words", "items").withColumns({
        "n_words": F.lit(0).cast("long"), "hit_words": F.array().cast("array<long>"), "items": F.array().cast("array<string>")})
    for turn in range(passes):
        own = items.filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == turn)
        held = spark.sparkContext.broadcast([tuple(r) for r in own.filter("text is not null").collect()])
        out = add_columns(out, _search(held, width, text_column, added),
                          "n_words long, hit_words array<long>, items array<string>", text_column)
    covered = F.aggregate(F.transform("hit_words", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)),
                          F.lit(0).cast("long"), lambda a, b: a + b)
    return out.withColumn("n_hit", covered)


def run_benchmark_overlap(spark, tables_dir: str) -> DataFrame:
    """Which benchmark items each document contains, and how many of its words
    lie in their passages."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
