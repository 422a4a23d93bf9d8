"""Toxicity of texts, through their disguises.

Insults are often written with digits for letters, letters spaced out or
repeated. Such a string is taken for what a noisy channel made of a word: its
characters span a lattice of possible letters, and a Viterbi search under a
character language model of the whole corpus finds the likeliest word. The
restored words are then scored by the beginnings and whole words that labelled
texts show to be toxic.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.pieces import length_groups, prefix_hashes, span_rows, unique_spans
from tillroll.llm.text import (add_columns, byte_table, crc_bucket, flat_bytes, per_text, sampled,
                               slices, span_hashes, split_words)
from tillroll.session import work_dir
from tillroll.sources.storage import checkpoint_table

#: Letters that a character may stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i"}
#: Log-probabilities of the channel: another character for a letter, and one more of the same letter.
SWAPPED, REPEATED = -1.0, -2.0
#: So many single characters in a row are read as spaced-out words.
SPACED = 4
#: Word beginnings of these lengths in bytes are features, besides whole words.
BEGINNINGS = range(4, 11)
#: About so many labelled texts to learn from.
LABELLED_TEXTS = 20_000

WORD_BYTES = byte_table(lambda b: chr(b) in "@$!" or 48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128)
_LETTER = np.zeros(256, np.int32)  # 0: edge of a word, 1-26: a-z, 27: any other
_LETTER[97:123] = np.arange(1, 27)
_LETTER[128:] = 27
_PLAIN = np.isin(np.arange(256), [*range(97, 123), *range(128, 256)])
_THRICE = re.compile(rb"([a-z])\1\1")


def _words(texts: pa.Array):
    data, offsets = flat_bytes(texts, lower=True)
    mapped, starts, ends = split_words(data, WORD_BYTES)
    return mapped, starts, ends, per_text(starts, offsets)


def _trigram_counts(text_column: str):
    def count(batches):
        total = np.zeros(28 ** 3, np.int64)
        for batch in slices(batches, text_column):
            mapped, *_ = _words(batch.column(text_column))
            codes = _LETTER[mapped]
            total += np.bincount(784 * codes[:-2] + 28 * codes[1:-1] + codes[2:], minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["gram", "n"])
    return count


def learn_characters(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Log-probabilities of a letter after two others, counted over all texts."""
    counts = (docs.select(text_column).mapInArrow(_trigram_counts(text_column), "gram long, n long")
              .groupBy("gram").agg(F.sum("n").alias("n")).toPandas())  # at most 28 ** 3 rows
    table = np.full(28 ** 3, 0.1)
    table[counts["gram"]] += counts["n"]
    table = table.reshape(28, 28, 28)
    table[0] += table[1:, 0].sum(axis=0)[None] * (np.arange(28) == 0)[:, None]  # what is before a word's edge doesn't matter
    return np.log(table / table.sum(axis=2, keepdims=True))


def restore(word: bytes, characters: np.ndarray, spaced: bool = False) -> bytes:
    """The likeliest word behind a disguised one, in lower case. Between ``spaced``
    characters a word may end and another begin; the letters of all are returned."""
    paths = {(0, 0): (0.0, b"")}
    before = b""
    for byte in word:
        seen = bytes([byte])
        options = [(seen, 0.0)] if _PLAIN[byte] else [(c.encode(), SWAPPED) for c in STANDS_FOR.get(chr(byte), "")]
        if spaced and before:
            paths = paths | {(0, 0): max((s + characters[a, b, 0], out) for (a, b), (s, out) in paths.items())}
        reached: dict[tuple[int, int], tuple[float, bytes]] = {}
        for (a, b), (score, out) in paths.items():
            if seen == before:
                kept = score + REPEATED
                if kept > reached.get((a, b), (-np.inf,))[0]:
                    reached[a, b] = kept, out
            for letter, cost in options:
                code = int(_LETTER[letter[0]])
                now = score + cost + characters[a, b, code]
                if now > reached.get((b, code), (-np.inf,))[0]:
                    reached[b, code] = now, out + letter
        paths = reached or paths  # a character that stands for nothing is skipped
        before = seen
    return max((s + characters[a, b, 0], out) for (a, b), (s, out) in paths.items())[1]


def _features(texts: pa.Array, characters: np.ndarray):
    """Features of each text's restored words: (hashes per distinct word as a
    matrix with 0 for none, index of each word's own, first word of each text)."""
    mapped, starts, ends, first = _words(texts)
    # Runs of single characters are words whose boundaries are unknown.
    single = np.diff(((ends - starts) == 1).astype(np.int8), prepend=0, append=0)
    spaced = []
    for a, b in zip(np.flatnonzero(single == 1).tolist(), np.flatnonzero(single == -1).tolist()):
        cuts = first[np.searchsorted(first, a, "right"):np.searchsorted(first, b)].tolist()
        spaced += [(i, j) for i, j in zip([a, *cuts], [*cuts, b]) if j - i >= SPACED]
    one, stop, own = unique_spans(span_hashes(mapped, starts, ends), starts, ends)
    strange = np.append(0, np.cumsum(~_PLAIN[mapped] & (mapped != 0), dtype=np.int32))
    odd = strange[stop] > strange[one]
    text = mapped.tobytes()
    thrice = {m.start() for m in _THRICE.finditer(text)}
    if thrice:
        odd[own[np.searchsorted(starts, sorted(thrice), "right") - 1]] = True
    extra: dict[bytes, int] = {}
    places = []
    for i, j in spaced:  # a word may begin at each letter, which takes the place of a character
        letters = _spaced_letters(text[starts[i]:ends[j - 1]].replace(b"\0", b""), characters)
        for k in range(len(letters)):
            word = letters[k:k + BEGINNINGS.stop - 1] if k else letters
            places.append((i + k, extra.setdefault(word, len(one) + len(extra))))
    restored = {int(i): _readings(text[one[i]:stop[i]], characters) for i in np.flatnonzero(odd)}
    second = {i: len(one) + len(extra) + k for k, i in enumerate(i for i, found in restored.items() if len(found) > 1)}
    hashes = np.zeros((len(one) + len(extra) + len(second), len(BEGINNINGS) + 1), np.uint64)
    plain = np.flatnonzero(~odd)
    for length, group in length_groups(one[plain], stop[plain]):
        hashes[plain[group]] = _beginnings(span_rows(mapped, one[plain[group]], length))
    for i, word in [*((i, found[0]) for i, found in restored.items()), *((second[i], restored[i][1]) for i in second),
                    *((i, word) for word, i in extra.items())]:
        if word:
            hashes[i] = _beginnings(np.frombuffer(word, np.uint8)[None])[0]
    for i, row in places:
        own[i] = row
    if second:  # a second reading stands before the first, as a word of its own
        row = np.zeros(len(hashes), np.int64)
        row[list(second)] = list(second.values())
        at = np.flatnonzero(row[own])
        own, first = np.insert(own, at, row[own[at]]), first + np.searchsorted(at, first)
    return hashes, own, first


def _readings(word: bytes, characters: np.ndarray) -> list[bytes]:
    """What a word may say: one reading takes marks and digits at its edges for
    letters ("$tupid"), the other leaves them out ("@moron"). Letter statistics
    alone often choose wrongly between the two, so both are kept."""
    found = []
    for part in (word.rstrip(b"!"), word.strip(b"@$!0123456789")):
        plain = all(_PLAIN[b] for b in part) and not _THRICE.search(part)
        found.append(part if plain else restore(part, characters))
    return list(dict.fromkeys(w for w in found if w)) or [b""]


def _spaced_letters(run: bytes, characters: np.ndarray) -> bytes:
    plain = all(_PLAIN[b] for b in run) and not _THRICE.search(run)
    return run if plain else restore(run, characters, spaced=True)


def _beginnings(rows: np.ndarray) -> np.ndarray:
    hashes = prefix_hashes(rows)
    out = np.zeros((len(rows), len(BEGINNINGS) + 1), np.uint64)
    part = hashes[:, BEGINNINGS.start:BEGINNINGS.stop]
    out[:, :part.shape[1]] = part
    out[:, -1] = ~hashes[:, -1]
    return out


@dataclass
class ToxicityModel:
    characters: np.ndarray
    toxic: np.ndarray  # sorted hashes of toxic beginnings and words
    weights: np.ndarray  # of the evidence and the constant


def _evidence(batch: pa.RecordBatch, text_column: str, characters: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """For each text: log(1 + toxic words) and log(1 + toxic words in a thousand)."""
    hashes, own, first = _features(batch.column(text_column), characters)
    maybe = np.zeros(1 << 16, bool)
    maybe[toxic >> np.uint64(48)] = True
    likely = maybe[hashes >> np.uint64(48)].any(axis=1)
    known = np.zeros(len(hashes), bool)
    known[likely] = np.isin(hashes[likely], toxic).any(axis=1)
    sums = np.append(0, np.cumsum(known[own]))[first]
    hits = np.diff(sums)
    return np.stack([np.log1p(hits), np.log1p(1000 * hits / np.maximum(np.diff(first), 1))], axis=1)


def labelled_texts(docs: DataFrame, labels: DataFrame, texts: int = LABELLED_TEXTS, id_column: str = "doc_id",
                   text_column: str = "text", label_column: str = "toxic") -> DataFrame:
    """About ``texts`` different texts of ``docs`` with their label (0 or 1) in
    ``labels``, to learn from.

    Ids and hashes of the texts meet the labels and decide; only then are the chosen
    texts read, so no text is shuffled. Texts without a label and labels without a
    text are left out.
    """
    text, known = F.col(text_column), labels.select(id_column, F.col(label_column).cast("int").alias("toxic"))
    marks = docs.filter(text.isNotNull()).select(id_column, F.xxhash64(text).alias("mark"))
    different = marks.join(known.filter("toxic in (0, 1)"), id_column).groupBy("mark", "toxic").agg(F.min(id_column).alias("of"))
    folder = work_dir(docs.sparkSession, "labelled-texts")
    different = checkpoint_table(different, f"{folder}/marks")
    chosen = different.filter(sampled(F.col("mark"), texts, different.count()))
    # About ``texts`` short rows.
    found = docs.join(F.broadcast(chosen), (F.col(id_column) == F.col("of")) & (F.xxhash64(text) == F.col("mark")))
    return checkpoint_table(found.select(text.alias(text_column), F.col("toxic").alias(label_column)), f"{folder}/texts")


def learn_toxicity(labelled: DataFrame, corpus: DataFrame, texts: int = LABELLED_TEXTS, text_column: str = "text",
                   label_column: str = "toxic") -> ToxicityModel:
    """A model from ``labelled`` texts (label 0 or 1) and the characters of ``corpus``.

    Learns from about ``texts`` different labelled texts, chosen by a hash of the
    text; copies of a text with the same label count once, and rows without a text
    or label teach nothing. A feature is toxic if chance would
    hardly put it into so many toxic texts and so few others. With no labelled
    texts every score is 0.
    """
    spark = labelled.sparkSession
    characters = learn_characters(corpus, text_column)
    rows = labelled.select(F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("toxic")).filter(
        "text is not null and toxic in (0, 1)")
    different = rows.select(F.xxhash64("text"), "toxic").distinct().count()
    rows = rows.filter(sampled(F.xxhash64("text"), texts, different)).distinct().persist()
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        rows.unpersist()
        return ToxicityModel(characters, np.zeros(0, np.uint64), np.array([0.0, 0.0, -20.0]))
    held = spark.sparkContext.broadcast(characters)

    def count(batches):
        for batch in slices(batches):
            hashes, own, first = _features(batch.column("text"), held.value)
            label = np.array(batch.column("toxic"))
            text_of = np.repeat(np.arange(batch.num_rows), np.diff(first))
            pairs = np.unique(text_of.astype(np.int64) * len(hashes) + own)  # a word counts once in a text
            all_features = hashes[pairs % len(hashes)]
            labels = np.repeat(label[pairs // len(hashes)], hashes.shape[1])
            owner = np.repeat(pairs // len(hashes), hashes.shape[1])
            flat = all_features.ravel()
            used = flat != 0
            order = np.lexsort((owner[used], flat[used]))
            flat, owner, labels = flat[used][order], owner[used][order], labels[used][order]
            fresh = np.ones(len(flat), bool)
            fresh[1:] = (flat[1:] != flat[:-1]) | (owner[1:] != owner[:-1])
            keys, at = np.unique(flat[fresh], return_index=True)
            if len(keys):
                toxic = np.add.reduceat(labels[fresh].astype(np.int64), at)
                total = np.diff(np.append(at, fresh.sum()))
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(toxic), pa.array(total)],
                                                 ["feature", "toxic", "total"])

    counts = rows.mapInArrow(count, "feature long, toxic long, total long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("total").alias("total")).filter("total >= 5").persist()
    base = sizes[1] / (sizes[0] + sizes[1])
    # The chance of so great a share of toxic texts is at most exp(-total * divergence).
    p = F.least(F.col("toxic") / F.col("total"), F.lit(1 - 1e-9))
    surprise = F.col("total") * (p * F.log(p / base) + (1 - p) * F.log((1 - p) / (1 - base)))
    # At this bar, chance alone is hardly expected to pass any of the features.
    bar = np.log(max(counts.count(), 1)) + 2
    strong = counts.filter((p > F.lit(max(0.6, base))) & (surprise > float(bar))).select("feature").toPandas()
    counts.unpersist()
    toxic = np.sort(strong["feature"].to_numpy(np.int64).view(np.uint64))

    def evidence(batches):
        for batch in slices(batches):
            x = _evidence(batch, "text", held.value, toxic)
            yield pa.RecordBatch.from_arrays([pa.array(x[:, 0]), pa.array(x[:, 1]), batch.column("toxic")], ["x", "y", "toxic"])

    seen = rows.mapInArrow(evidence, "x double, y double, toxic int").toPandas()  # one short row for each sampled text
    rows.unpersist()
    return ToxicityModel(characters, toxic, _logistic(seen[["x", "y"]].to_numpy(), seen["toxic"].to_numpy()))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression, the constant last (Newton's method)."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    penalty = ridge * np.diag([*np.ones(x.shape[1] - 1), 0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty @ w
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p) + 1e-6)[:, None]) + penalty + 1e-9 * np.eye(len(w)), slope)
    return w


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1; 0.5 or more means toxic. Null and
    empty texts have no toxic word and score accordingly low. A column
    ``toxicity`` of ``docs`` is replaced."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        m = held.value

        def compute(batch: pa.RecordBatch) -> list:
            x = _evidence(batch, text_column, m.characters, m.toxic)
            return [pa.array(1 / (1 + np.exp(-np.clip(x @ m.weights[:-1] + m.weights[-1], -30, 30))))]
        return compute

    return add_columns(docs, make, "toxicity double", text_column)


def run_score_toxicity(spark, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four in five."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    held_out = F.coalesce(crc_bucket("doc_id", 5) == 0, F.lit(False))
    model = learn_toxicity(labelled_texts(docs.filter(~held_out), labels), docs)
    found = score_toxicity(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
