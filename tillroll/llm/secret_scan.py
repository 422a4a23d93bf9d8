"""Secrets in texts: known forms, and strings that look random.

Patterns find assignments, access keys and long hexadecimal strings. Other long
unbroken strings are judged by two character Markov models, one of random
strings and one of ordinary identifiers, both learned from labelled samples: a
string is a secret if the ratio of its likelihoods outweighs how rare secrets are.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import add_columns, flat_bytes, sampled, slices

#: Kinds with their patterns, the group that holds the secret and its least length.
PATTERNS = {
    "assign": (re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE), 2, 6),
    "access": (re.compile(rb"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(rb"[0-9a-f]+"), 0, 24),
}
RANDOM = "random"
KINDS = [*PATTERNS, RANDOM]
#: Strings judged by the models.
CANDIDATE = re.compile(rb"[A-Za-z0-9+/_=-]{20,}")
IDENTIFIER = re.compile(rb"[A-Za-z0-9+/_=-]{6,}")
#: Of so many strings, one is taken to be a secret; sets the ratio to exceed.
RARITY = 1_000_000
SAMPLE_TEXTS = 20_000
#: How many observations the frequency of single characters counts for.
BACKOFF = 5

_SYMBOLS = b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-."
_CODES = np.zeros(256, np.int64)
_CODES[list(_SYMBOLS)] = np.arange(1, len(_SYMBOLS) + 1)
SIZE = len(_SYMBOLS) + 1
# Runs shorter than the least length can't match, so they are passed over early.
_LONG_HEX = re.compile(rb"[0-9a-f]{%d,}" % PATTERNS["hex"][2])


def known_secrets(text: bytes) -> list[tuple[int, int, str, int]]:
    """(start, end, kind, start of the secret itself) in bytes, by kind and place."""
    out = []
    for kind, (pattern, group, least) in PATTERNS.items():
        for m in (_LONG_HEX if kind == "hex" else pattern).finditer(text):
            if m.end(group) - m.start(group) >= least:
                out.append((m.start(), m.end(), kind, m.start(group)))
    return out


def _transitions(strings: list[bytes]) -> np.ndarray:
    """Counts of character pairs; 0 stands before the first character."""
    table = np.zeros((SIZE, SIZE), np.int64)
    codes = _CODES[np.frombuffer(b"\0" + b"\0".join(strings), np.uint8)]
    inside = codes[1:] > 0
    np.add.at(table, (codes[:-1][inside], codes[1:][inside]), 1)
    return table


def _sample_counts(text_column: str):
    def count(batches):
        totals = {name: np.zeros((SIZE, SIZE), np.int64) for name in ("random", "ordinary")}
        for batch in slices(batches, text_column):
            text = flat_bytes(batch.column(text_column), after="\n")[0].tobytes()
            spans = sorted((s, e) for _, e, _, s in known_secrets(text))
            totals["random"] += _transitions([text[s:e] for s, e in spans])
            rest, at = [], 0
            for s, e in spans:
                rest.append(text[at:s])
                at = max(at, e)
            totals["ordinary"] += _transitions(IDENTIFIER.findall(b"\n".join([*rest, text[at:]])))
        for name, table in totals.items():
            a, b = np.nonzero(table)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(a), pa.string()), pa.array(a), pa.array(b),
                                              pa.array(table[a, b])], ["label", "a", "b", "n"])
    return count


def learn_strings(texts: DataFrame, sample: int = SAMPLE_TEXTS, text_column: str = "text") -> np.ndarray:
    """The log-likelihood ratio of every character pair, random to ordinary.

    The samples are labelled by the known forms: what they hold is random, all
    other identifiers are ordinary. They come from about ``sample`` texts,
    chosen by a hash of the text.
    """
    chosen = texts.select(F.col(text_column).alias("text")).filter(sampled(F.xxhash64("text"), sample, texts.count()))
    counts = (chosen.mapInArrow(_sample_counts("text"), "label string, a long, b long, n long")
              .groupBy("label", "a", "b").agg(F.sum("n").alias("n")).toPandas())  # at most SIZE x SIZE for each label
    models = {}
    for name in ("random", "ordinary"):
        own = counts[counts["label"] == name]
        table = np.zeros((SIZE, SIZE))
        table[own["a"], own["b"]] = own["n"]
        single = table.sum(axis=0)[1:] + 0.5
        # Where a character is seldom seen, what follows it is judged by itself.
        table = table[:, 1:] + BACKOFF * single / single.sum()
        share = table / table.sum(axis=1, keepdims=True)
        if name == "random":  # half of it any alphabet, as the samples may all be of one
            share = (share + 1 / (SIZE - 1)) / 2
        models[name] = np.log(share)
    return np.pad(models["random"] - models["ordinary"], ((0, 0), (1, 0)))


def looks_random(string: bytes, ratios: np.ndarray) -> bool:
    codes = _CODES[np.frombuffer(b"\0" + string, np.uint8)]
    return bool(ratios[codes[:-1], codes[1:]].sum() > np.log(RARITY))


def find_secrets(docs: DataFrame, ratios: np.ndarray, text_column: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: kind, start, end and ``value_start`` (where the
    secret itself begins) of each one, in characters, ends exclusive, ordered by
    start and then by kind.

    Known forms are all reported, even where two kinds overlap; a string judged
    random is added where it touches none of them. Null and empty texts have
    none. A column ``secrets`` of ``docs`` is replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(ratios)
    entry = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value_start", pa.int64())])

    def make():
        table = held.value

        def compute(batch: pa.RecordBatch) -> list:
            data, offsets = flat_bytes(batch.column(text_column), after="\n")
            text = data.tobytes()
            spans = known_secrets(text)
            taken = sorted((s, e) for s, e, _, _ in spans)
            starts = np.array([s for s, _ in taken], np.int64)
            reach = np.maximum.accumulate(np.array([e for _, e in taken], np.int64)) if taken else starts
            for m in CANDIDATE.finditer(text):
                before = int(np.searchsorted(starts, m.end()))  # of those that start before its end
                if not (before and reach[before - 1] > m.start()) and looks_random(m[0], table):
                    spans.append((m.start(), m.end(), RANDOM, m.start()))
            out: list[list] = [[] for _ in range(batch.num_rows)]
            rows = np.searchsorted(offsets, [s[0] for s in spans], "right") - 1
            before: dict[int, np.ndarray] = {}
            for row, (start, end, kind, value) in zip(rows.tolist(), spans):
                if row not in before:  # characters before each byte of the text
                    own = data[offsets[row]:offsets[row + 1]]
                    before[row] = np.append(0, np.cumsum((own & 0xC0) != 0x80))
                place = [int(before[row][x - offsets[row]]) for x in (start, end, value)]
                out[row].append((place[0], KINDS.index(kind), place[1], place[2]))
            return [pa.array([[{"kind": KINDS[k], "start": s, "end": e, "value_start": v} for s, k, e, v in sorted(x)]
                              for x in out], pa.list_(entry))]
        return compute

    return add_columns(docs, make, "secrets array<struct<kind:string,start:long,end:long,value_start:long>>", text_column)


def redact_secrets(found: DataFrame, mark: str = "[secret]", text_column: str = "text") -> DataFrame:
    """``found`` (with ``secrets``) with each secret's own characters replaced by
    ``mark``; overlapping ones become one mark. Other texts stay as they are."""
    text = F.col(text_column)

    def cut(state: Column, s: Column) -> Column:
        fresh = s["value_start"] >= state["at"]
        kept = F.concat(state["out"], F.substring(text, state["at"] + 1, s["value_start"] - state["at"]), F.lit(mark))
        return F.struct(F.when(fresh, kept).otherwise(state["out"]).alias("out"),
                        F.greatest(state["at"], s["end"]).alias("at"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))
    by_value = F.array_sort("secrets", lambda a, b: (a["value_start"] - b["value_start"]).cast("int"))
    rest = lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
    return found.withColumn(text_column, F.when(F.size("secrets") > 0, F.aggregate(by_value, start, cut, rest)).otherwise(text))


def run_secret_scan(spark, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, a digest of their
    places, and the places of all that was found."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, learn_strings(docs))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    place = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("secrets", lambda s: s["kind"] != RANDOM)
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in PATTERNS],
                        F.sha2(place(known), 256).alias("base_sha256"), place(F.col("secrets")).alias("spans"))
