"""The main text of web pages by a recurrent block labeller.

A page becomes the sequence of its leaf blocks. Each block is a vector of its
tag path (element names, classes and ids), its hashed words and its shape; a
bidirectional LSTM reads the sequence in both directions and labels every block
as main text or not, so each decision sees the whole page. The network is
trained on pages whose markup itself names its parts, with those names hidden
now and then so that it also learns from words, shape and neighbours.
"""

from __future__ import annotations

import html
import re
import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import add_columns, sampled

_RAW = "script|style|template|noscript|iframe|svg|textarea"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|(?P<text>[^<]+|<)", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")
#: Elements inside a line of text; all others begin a new block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open one of the same kind by starting.
_RESTARTS = frozenset("p li dt dd tr td th option".split())

#: Names in markup that tell parts of a page apart; they label the training pages.
MAIN_NAMES = frozenset("article main".split())
OTHER_NAMES = frozenset("head nav menu header footer aside sidebar form button select ad ads advert advertisement banner "
                        "promo sponsored notice notices cookie cookies consent alert comment comments reply replies "
                        "related share social subscribe newsletter breadcrumb breadcrumbs pagination widget popup modal".split())

PATH_SIZE, WORD_SIZE, HIDDEN = 512, 64, 12
INPUTS = PATH_SIZE + WORD_SIZE + 3
TRAINING_PAGES = 250
#: A training step reads at most so many blocks in a row of a page, from another place each time.
STRETCH = 200


@dataclass
class Block:
    path: frozenset[str]
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def blocks(page: str) -> list[Block]:
    """The leaf blocks of a page that hold text, in page order."""
    stack: list[tuple[str, tuple[str, ...]]] = []
    out: list[Block] = []
    current: Block | None = None
    for m in _TOKEN.finditer(page):
        if m["text"] is not None:
            if current is None:
                if m["text"].isspace():
                    continue
                current = Block(frozenset(n for _, names in stack for n in names))
                out.append(current)
            current.parts.append(m["text"])
            if any(tag == "a" for tag, _ in stack):
                current.linked += len(m["text"])
        elif m["tag"]:
            tag = m["tag"].lower()
            if tag == "br" and current is not None:
                current.parts.append(" ")
            elif tag not in INLINE and tag != "br":
                current = None
            if m["end"]:
                for k in range(len(stack) - 1, -1, -1):
                    if stack[k][0] == tag:
                        del stack[k:]
                        break
            elif tag not in VOID:
                if tag in _RESTARTS:
                    for k in range(len(stack) - 1, -1, -1):
                        if stack[k][0] == tag:
                            del stack[k:]
                            break
                        if stack[k][0] not in INLINE:
                            break
                names = {w for groups in _NAMES.findall(m["rest"]) for w in _WORD.findall("".join(groups).lower())}
                stack.append((tag, (tag, *sorted(names))))
    return [b for b in out if b.text]


def _slot(name: str, size: int) -> int:
    return zlib.crc32(name.encode()) % size


def vectors(page: list[Block], hidden: frozenset[str] = frozenset()) -> np.ndarray:
    """One input row for each block; names in ``hidden`` are left out of paths."""
    out = np.zeros((len(page), INPUTS), np.float32)
    for row, block in zip(out, page):
        for name in block.path - hidden:
            row[_slot(name, PATH_SIZE)] = 1
        text = block.text
        words = text.lower().split()
        for word in words:
            row[PATH_SIZE + _slot(word, WORD_SIZE)] += 1 / len(words)
        row[-3:] = np.log1p(len(text)) / 8, min(1.0, block.linked / len(text)), text[-1] in ".!?"
    return out


def marked_label(block: Block) -> int:
    """1 for main text by the names in the markup, else 0."""
    return int(bool(block.path & MAIN_NAMES) and not block.path & OTHER_NAMES)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """A bidirectional LSTM with one output for each block."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)
        self.w = {"x": draw(2, INPUTS, 4 * HIDDEN) / 4, "h": draw(2, HIDDEN, 4 * HIDDEN),
                  "b": np.zeros((2, 4 * HIDDEN), np.float32), "out": draw(2 * HIDDEN, 1)[:, 0], "c": np.zeros(1, np.float32)}
        self.w["b"][:, HIDDEN:2 * HIDDEN] = 1  # remember at first

    @staticmethod
    def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        x = np.zeros((max(map(len, pages)), len(pages), INPUTS), np.float32)
        for i, page in enumerate(pages):
            x[:len(page), i] = page
        return x, np.arange(len(x))[:, None] < np.array([len(p) for p in pages])

    def _read(self, x: np.ndarray, mask: np.ndarray, side: int):
        """States of one direction, and what its training step needs."""
        steps, n = mask.shape
        h, c = np.zeros((n, HIDDEN), np.float32), np.zeros((n, HIDDEN), np.float32)
        inputs = x @ self.w["x"][side] + self.w["b"][side]
        states, saved = np.zeros((steps, n, HIDDEN), np.float32), []
        for t in range(steps) if side == 0 else range(steps - 1, -1, -1):
            gates = inputs[t] + h @ self.w["h"][side]
            i, f, o = (_sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN:])
            on = mask[t][:, None]
            fresh = f * c + i * g
            saved.append((t, h, c, i, f, o, g, fresh, on))
            c = np.where(on, fresh, c)
            h = np.where(on, o * np.tanh(fresh), h)
            states[t] = h
        return states, saved

    def _forward(self, x: np.ndarray, mask: np.ndarray):
        sides = [self._read(x, mask, side) for side in (0, 1)]
        both = np.concatenate([s for s, _ in sides], axis=2)
        return _sigmoid(both @ self.w["out"] + self.w["c"]), both, [saved for _, saved in sides]

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """The probability of main text for each block of each page."""
        out: list[np.ndarray] = [np.zeros(0, np.float32)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: len(pages[i]))
        while order:  # pages of similar length together, so that little is padding
            longest = len(pages[order[-1]])
            part = order[-max(1, 4096 // longest):]
            del order[-len(part):]
            scores = self._forward(*self._padded([pages[i] for i in part]))[0]
            for k, i in enumerate(part):
                out[i] = scores[:len(pages[i]), k]
        return out

    def _gradients(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> dict[str, np.ndarray]:
        x, mask = self._padded(pages)
        y = np.zeros(mask.shape, np.float32)
        for i, own in enumerate(labels):
            y[:len(own), i] = own
        scores, both, saved = self._forward(x, mask)
        error = (scores - y) * mask / mask.sum()
        grad = {k: np.zeros_like(v) for k, v in self.w.items()}
        grad["out"], grad["c"] = np.einsum("tn,tnh->h", error, both), error.sum(keepdims=True)[0]
        back = error[..., None] * self.w["out"]
        for side in (0, 1):
            into = np.zeros((*mask.shape, 4 * HIDDEN), np.float32)
            dh = np.zeros((mask.shape[1], HIDDEN), np.float32)
            dc = np.zeros_like(dh)
            for t, h, c, i, f, o, g, fresh, on in reversed(saved[side]):
                dh = dh + back[t][:, side * HIDDEN:(side + 1) * HIDDEN]
                tanh = np.tanh(fresh)
                d = (dc + dh * o * (1 - tanh ** 2)) * on
                gates = np.concatenate([d * g * i * (1 - i), d * c * f * (1 - f), dh * on * tanh * o * (1 - o),
                                        d * i * (1 - g ** 2)], axis=1)
                into[t] = gates
                grad["h"][side] += h.T @ gates
                dh = gates @ self.w["h"][side].T + dh * ~on
                dc = d * f + dc * ~on
            grad["x"][side] = np.tensordot(x, into, axes=([0, 1], [0, 1]))
            grad["b"][side] = into.sum(axis=(0, 1))
        return grad

    def train(self, pages: list[list[Block]], epochs: int = 25, batch: int = 32, rate: float = 0.02, seed: int = 0) -> None:
        """Adam on cross-entropy. In part of the pages the names that gave the
        labels are hidden, and made-up side blocks are mixed in."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.w.items()}
        square = {k: np.zeros_like(v) for k, v in self.w.items()}
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(pages))
            for start in range(0, len(order), batch):
                inputs, labels = [], []
                for k in order[start:start + batch]:
                    start_block = int(rng.integers(len(pages[k]) - STRETCH + 1)) if len(pages[k]) > STRETCH else 0
                    page = _with_side_blocks(pages[k][start_block:start_block + STRETCH], rng)
                    hidden = MAIN_NAMES if rng.random() < 0.25 else frozenset()
                    inputs.append(vectors(page, hidden))
                    labels.append(np.array([marked_label(b) for b in page], np.float32))
                step += 1
                for name, g in self._gradients(inputs, labels).items():
                    mean[name] += 0.1 * (g - mean[name])
                    square[name] += 0.001 * (g * g - square[name])
                    change = mean[name] / (1 - 0.9 ** step) / (np.sqrt(square[name] / (1 - 0.999 ** step)) + 1e-8)
                    self.w[name] -= rate * change


def _with_side_blocks(page: list[Block], rng: np.random.Generator) -> list[Block]:
    """The page with up to nine more blocks, of its own words, in side parts of any name."""
    page = list(page)
    names = sorted(OTHER_NAMES)
    inside = page[0].path & {"html", "body"}
    for _ in range(rng.integers(0, 10)):
        words = page[rng.integers(len(page))].text.split()
        start = int(rng.integers(len(words)))
        at = int(rng.integers(len(page) + 1))
        around = page[at - 1].path & MAIN_NAMES if at and rng.random() < 0.5 else frozenset()
        path = inside | around | {("div", "section", "ul", "body")[rng.integers(4)], names[rng.integers(len(names))],
                                  ("p", "li", "span", "div")[rng.integers(4)]}
        page.insert(at, Block(frozenset(path), [html.escape(" ".join(words[start:start + int(rng.integers(1, 40))]))]))
    return page


def train_labeller(pages: DataFrame, sample: int = TRAINING_PAGES, html_column: str = "html") -> Labeller:
    """A labeller trained on about ``sample`` pages, chosen by a hash of the page,
    among those that name their main part (``article`` or ``main``). With none,
    it is trained on nothing but a small page of that form."""
    named = pages.select(F.col(html_column).alias("html")).filter(F.col(html_column).rlike(r"(?i)<(article|main)\b"))
    rows = (named.filter(sampled(F.xxhash64("html"), 1.5 * sample, named.count()))
            .limit(sample).collect())  # at most ``sample`` pages to learn from
    found = [b for r in sorted(rows) if (b := blocks(r["html"]))]
    found = found or [blocks("<body><nav>Home</nav><article><h1>Title</h1><p>Some text.</p></article><footer>End</footer>")]
    labeller = Labeller()
    labeller.train(found, epochs=max(25, 2000 // len(found)) if len(found) < 80 else 25)
    return labeller


def extract_text(pages: DataFrame, labeller: Labeller, html_column: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with ``name``: the main text of each page, its blocks joined by
    single spaces in page order. Null and empty pages, and those without main
    text, give an empty text. A column of that name is replaced."""
    held = pages.sparkSession.sparkContext.broadcast(labeller)

    def make():
        model = held.value

        def compute(batch: pa.RecordBatch) -> list:
            found = [blocks(p or "") for p in batch.column(html_column).to_pylist()]
            scores = model.label([vectors(p) for p in found])
            return [pa.array([" ".join(b.text for b, s in zip(p, own) if s >= 0.5) for p, own in zip(found, scores)], pa.string())]
        return compute

    return add_columns(pages, make, f"`{name}` string", html_column, size=1 << 20)


def run_extract_text(spark, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    found = extract_text(pages, train_labeller(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
