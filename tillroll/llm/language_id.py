"""Language of a text by segmentation-marginalised unigrams.

Each language is a unigram model: a probability for every piece of a fixed,
public vocabulary. A word's probability in a language is the sum over all its
segmentations into pieces (forward algorithm), a text's is the product over its
words, and the language with the greatest one wins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.pieces import (Pieces, all_segmentations, best_segmentations, length_groups,
                                 load_pieces, span_rows, unique_spans)
from tillroll.llm.text import (add_columns, byte_table, crc_bucket, flat_bytes, per_text, slices,
                               span_hashes, split_words)

UNKNOWN = "und"
#: Texts to learn from, for each language, on average.
TEXTS_PER_LANGUAGE = 2000
#: How many pieces' weight the vocabulary's own frequencies have beside those counted.
PRIOR_PIECES = 2000
BYTE_PROBABILITY = 1e-7
#: Longer unbroken strings are scored in parts of this length.
PART_BYTES = 64

LETTER_BYTES = byte_table(lambda b: 65 <= b <= 90 or 97 <= b <= 122 or b >= 128)


def _distinct_words(texts: pa.Array):
    """Bytes with each word after a space, its distinct words' starts and ends,
    the index of each word's own, and the first word of each text (n + 1)."""
    data, offsets = flat_bytes(texts, before=" ", lower=True)
    mapped, starts, ends = split_words(data, LETTER_BYTES)
    mapped = np.where(mapped == 0, np.uint8(32), mapped)
    starts = starts - 1
    if len(starts) and (ends - starts).max() > PART_BYTES:
        parts = -(-(ends - starts) // PART_BYTES)
        nth = np.arange(int(parts.sum())) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(starts, parts) + PART_BYTES * nth
        ends = np.minimum(starts + PART_BYTES, np.repeat(ends, parts))
    one, stop, own = unique_spans(span_hashes(mapped, starts, ends), starts, ends)
    return mapped, one, stop, own, per_text(starts, offsets)


def _piece_counts(pieces, lang_column: str, text_column: str):
    def count(batches):
        vocabulary: Pieces = pieces.value
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches, text_column):
            langs = np.array(batch.column(lang_column).to_pylist(), object)
            for lang in dict.fromkeys(langs):
                own_rows = batch.filter(pa.array(langs == lang))
                data, one, stop, own, _ = _distinct_words(own_rows.column(text_column))
                times = np.bincount(own, minlength=len(one))
                total = totals.setdefault(lang, np.zeros(len(vocabulary.texts)))
                for length, group in length_groups(one, stop):
                    ids, sizes = best_segmentations(vocabulary, span_rows(data, one[group], length))
                    total += np.bincount(ids, np.repeat(times[group], sizes), minlength=len(total))
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used),
                                              pa.array(total[used].astype(np.int64))], ["lang", "piece", "n"])
    return count


def learn_languages(labelled: DataFrame, model: str | None = None, texts_per_language: int = TEXTS_PER_LANGUAGE,
                    text_column: str = "text", lang_column: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages' names and the log-probability of every piece in each.

    Learns from about ``texts_per_language`` texts of each language, chosen by a
    hash of the text; rows without a text or language teach nothing.
    """
    spark = labelled.sparkSession
    pieces = load_pieces(model)
    rows = labelled.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text")).filter(
        "lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    names = sorted(sizes)
    if not names:
        return [], np.zeros((len(pieces.texts), 0))
    share = F.create_map(*[F.lit(x) for n in names for x in (n, min(1.0, texts_per_language / sizes[n]))])
    chosen = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    counts = (chosen.mapInArrow(_piece_counts(spark.sparkContext.broadcast(pieces), "lang", "text"),
                                "lang string, piece long, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n")))
    table = np.zeros((len(pieces.texts), len(names)))
    found = counts.toPandas()  # at most the vocabulary for each language
    table[found["piece"], [names.index(x) for x in found["lang"]]] = found["n"]
    usual = np.exp(np.minimum(pieces.scores, 0))
    usual[list(pieces.unused | set(pieces.byte_ids.tolist()))] = 0
    table += PRIOR_PIECES * (usual / usual.sum())[:, None]
    return names, np.log(np.maximum(table / table.sum(axis=0), 1e-300))


def identify_language(docs: DataFrame, languages: tuple[list[str], np.ndarray], model: str | None = None,
                      text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the winner's share of the
    probability (0 to 1). Texts that are null or have no letter get ``und`` and
    0, and so do all if no language was learned; of equally likely languages the
    first by name wins. Columns of ``docs`` with these names are replaced.
    """
    names, table = languages
    held = docs.sparkSession.sparkContext.broadcast((load_pieces(model), np.exp(table)))

    def make():
        pieces, probabilities = held.value
        byte = np.full(len(names), BYTE_PROBABILITY)

        def compute(batch: pa.RecordBatch) -> list:
            data, one, stop, own, first = _distinct_words(batch.column(text_column))
            words = np.zeros((len(one), len(names)))
            for length, group in length_groups(one, stop):
                words[group] = all_segmentations(pieces, span_rows(data, one[group], length), probabilities, byte)
            totals = np.zeros((batch.num_rows, len(names)))
            full = np.flatnonzero(np.diff(first))
            if len(full) and names:
                totals[full] = np.add.reduceat(words[own], first[full])
                shares = np.exp(totals - totals.max(axis=1, keepdims=True))
                shares /= shares.sum(axis=1, keepdims=True)
                best = shares.argmax(axis=1)
                known = np.diff(first) > 0
                return [pa.array([names[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()),
                        pa.array(np.where(known, shares.max(axis=1), 0.0))]
            return [pa.array([UNKNOWN] * batch.num_rows, pa.string()), pa.array(np.zeros(batch.num_rows))]
        return compute

    found = add_columns(docs, make, "lang_pred string, score double", text_column)
    letter = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    return found.withColumns({"lang_pred": F.when(letter, F.col("lang_pred")).otherwise(UNKNOWN),
                              "score": F.when(letter, F.col("score")).otherwise(0.0)})


def held_out(id_column: str = "doc_id") -> Column:
    """Every fourth document on average is kept from learning, to test on."""
    return F.coalesce(crc_bucket(id_column, 4) == 2, F.lit(False))


def run_identify_language(spark, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three in four."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    languages = learn_languages(docs.filter(~held_out()))
    found = identify_language(docs.select("doc_id", "text"), languages)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
