"""A vocabulary of text pieces and the segmentations of words into them.

Words of equal length advance together: for each piece length, the hashes of
all their substrings are looked up among the sorted hashes of the pieces of
that length, and the results feed one pass over the word positions, for all
words at once. That pass either keeps the best way to reach each position
(Viterbi) or sums all ways (forward algorithm).
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BLOOM_BITS = 16
#: Words of one length that are segmented together hold about this many bytes.
GROUP_BYTES = 1 << 18


def model_path(path: str | None = None) -> str:
    """The given SentencePiece model, or the one in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass
class Pieces:
    """Pieces as UTF-8 bytes with a plain space for the word mark, and a score
    for each: a log-probability. The id of ``byte_ids[b]`` stands for byte b."""

    texts: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    byte_score: float
    unused: frozenset[int] = frozenset()
    _tables: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    _bloom: dict[int, np.ndarray] = field(default_factory=dict)

    def __post_init__(self):
        by_length: dict[int, list[int]] = {}
        skip = self.unused | set(self.byte_ids.tolist())
        for i, text in enumerate(self.texts):
            if text and i not in skip:
                by_length.setdefault(len(text), []).append(i)
        for length, ids in by_length.items():
            rows = np.frombuffer(b"".join(self.texts[i] for i in ids), np.uint8).reshape(len(ids), length)
            keys = prefix_hashes(rows)[:, -1]
            order = np.argsort(keys)
            self._tables[length] = keys[order], np.array(ids)[order]
            bloom = np.zeros(1 << _BLOOM_BITS, bool)
            bloom[self._bucket(keys)] = True
            self._bloom[length] = bloom

    @staticmethod
    def _bucket(keys: np.ndarray) -> np.ndarray:
        return keys * _BASE >> np.uint64(64 - _BLOOM_BITS)

    @property
    def lengths(self) -> list[int]:
        return sorted(self._tables)

    def find(self, keys: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``keys`` (flat) pieces of this length occur, and their ids."""
        known, ids = self._tables[length]
        maybe = np.flatnonzero(self._bloom[length][self._bucket(keys)])
        at = np.minimum(np.searchsorted(known, keys[maybe]), len(known) - 1)
        right = known[at] == keys[maybe]
        return maybe[right], ids[at[right]]


def load_pieces(path: str | None = None) -> Pieces:
    """The pieces of a SentencePiece model file.

    A unigram model's scores are log-probabilities and are kept. A model of
    merges only ranks its pieces; ranks become log-probabilities by Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    with open(model_path(path), "rb") as file:
        raw = file.read()
    processor = SentencePieceProcessor(model_proto=raw)
    model = sentencepiece_model_pb2.ModelProto.FromString(raw)
    n = processor.get_piece_size()
    scores = np.array([processor.get_score(i) for i in range(n)], np.float64)
    byte_ids = np.full(256, processor.unk_id(), np.int64)
    unused = {i for i in range(n) if processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)}
    for i in range(n):
        if processor.is_byte(i):
            byte_ids[int(processor.id_to_piece(i)[1:-1], 16)] = i
    texts = [processor.id_to_piece(i).replace("▁", " ").encode() for i in range(n)]
    if model.trainer_spec.model_type != model.trainer_spec.UNIGRAM:
        usual = np.array([i for i in range(n) if i not in unused and not processor.is_byte(i)])
        rank = np.empty(len(usual))
        rank[np.argsort(-scores[usual], kind="stable")] = np.arange(1, len(usual) + 1)
        scores[usual] = -np.log(rank) - np.log(np.log(len(usual)) + 0.5772)
    usual = [i for i in range(n) if i not in unused and not processor.is_byte(i)]
    return Pieces(texts, scores, byte_ids, float(scores[usual].min()) - 10, frozenset(unused))


def prefix_hashes(rows: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes of equally long byte rows, the empty
    one first."""
    out = np.zeros((len(rows), rows.shape[1] + 1), np.uint64)
    for j in range(rows.shape[1]):
        out[:, j + 1] = out[:, j] * _BASE + rows[:, j] + np.uint64(1)
    return out


def length_groups(starts: np.ndarray, ends: np.ndarray):
    """(length, indexes) of spans of equal length, at most about GROUP_BYTES a group."""
    lengths = ends - starts
    order = np.argsort(lengths, kind="stable")
    edges = np.flatnonzero(np.diff(lengths[order], prepend=-1, append=-1))
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        length = int(lengths[order[a]])
        step = max(1, GROUP_BYTES // max(length, 1))
        for i in range(a, b, step):
            yield length, order[i:min(i + step, b)]


def occurrences(pieces: Pieces, rows: np.ndarray):
    """For each piece length that fits: (length, flat positions, ids) of all
    pieces in the rows; a flat position is row * (starts per row) + start."""
    hashes = prefix_hashes(rows)
    for length in pieces.lengths:
        if length > rows.shape[1]:
            break
        power = np.uint64(pow(int(_BASE), length, 1 << 64))
        keys = hashes[:, length:] - hashes[:, :-length] * power
        at, ids = pieces.find(keys.ravel(), length)
        if len(at):
            yield length, at, ids


def best_segmentations(pieces: Pieces, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The likeliest pieces of equally long byte rows: all ids in row order, and
    how many each row has. Bytes that no piece covers become byte pieces."""
    n, width = rows.shape
    best = np.full((width + 1, n), -np.inf)
    best[0] = 0
    back = np.ones((width + 1, n), np.int32)
    last = np.empty((width + 1, n), np.int64)
    found = []
    for length, at, ids in occurrences(pieces, rows):
        starts = width - length + 1
        table = np.full((starts, n), -1, np.int32)
        table[at % starts, at // starts] = ids
        found.append((length, table))
    scores = np.append(pieces.scores, -np.inf)  # -1: no piece
    for j in range(1, width + 1):
        best[j] = best[j - 1] + pieces.byte_score
        last[j] = pieces.byte_ids[rows[:, j - 1]]
        for length, table in found:
            if length > j:
                break
            ids = table[j - length]
            score = best[j - length] + scores[ids]
            better = score > best[j]
            np.copyto(best[j], score, where=better)
            np.copyto(back[j], length, where=better)
            np.copyto(last[j], ids, where=better)
    out = np.full((n, width), -1, np.int64)
    here = np.full(n, width)
    row = np.arange(n)
    while len(row):
        out[row, here - 1] = last[here, row]
        here = here - back[here, row]
        more = here > 0
        row, here = row[more], here[more]
    used = out >= 0
    return out[used], used.sum(axis=1)


def all_segmentations(pieces: Pieces, rows: np.ndarray, probabilities: np.ndarray,
                      byte_probability: np.ndarray) -> np.ndarray:
    """The log-probability of equally long byte rows under several models at
    once, summed over all segmentations. ``probabilities`` has a row for each
    piece and a column for each model."""
    n, width = rows.shape
    models = probabilities.shape[1]
    reach = np.zeros((width + 1, n, models))
    reach[0] = 1
    scale = np.zeros((n, models))
    found = []
    for length, at, ids in occurrences(pieces, rows):
        starts = width - length + 1
        table = np.full((starts, n), -1, np.int32)
        table[at % starts, at // starts] = ids
        found.append((length, table))
    longest = max((length for length, _ in found), default=1)
    probabilities = np.vstack([probabilities, np.zeros(models)])
    for j in range(1, width + 1):
        total = reach[j - 1] * byte_probability
        for length, table in found:
            if length > j:
                break
            total += reach[j - length] * probabilities[table[j - length]]
        reach[j] = total
        if j % 16 == 0:  # keeps long words within the range of floats
            low = max(0, j - longest)
            top = reach[low:j + 1].max(axis=0)
            reach[low:j + 1] /= top
            scale += np.log(top)
    return np.log(reach[width]) + scale


def unique_spans(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """One span for each distinct hash: (starts, ends, index of each span's own)."""
    _, first, own = np.unique(hashes, return_index=True, return_inverse=True)
    return starts[first], ends[first], own


def span_rows(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The bytes of equally long spans as rows."""
    return data[starts[:, None] + np.arange(length)]
