"""Main text of web pages by a recurrent block labeller.

A page is cut into its leaf blocks.  A bidirectional LSTM reads them in page order,
each as a vector of its tag path (names, classes and ids of the elements around it)
and of its hashed words, and tells for every block whether it belongs to the
article; so each verdict knows the whole page.  The labeller is trained on pages
that are made up from common layouts, and always gives the same weights.

A null or empty page has an empty text.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.sources.tables import read_table
from llm import bytestext as bt

# Outside of quotes a tag holds no further "<", so a page full of unclosed tags is read once.
TAG = re.compile(r"""<!--.*?(?:--!?>|\Z)|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^<>]*>""", re.S)
NAME = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
PART = re.compile(r"[A-Za-z]+")

HIDDEN = {"script", "style", "noscript", "template", "title", "textarea", "select", "svg", "iframe", "object", "math", "head"}
RAW = {"script", "style", "noscript", "template", "title", "textarea", "iframe"}
INLINE = set("""
a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span
strike strong sub sup time tt u var wbr
""".split())
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
ENDS_PARAGRAPH = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "td", "th"}

PATHS, WORDS, SHAPES = 256, 32, 4  # sizes of the parts of a block's vector
INPUTS, UNITS = PATHS + WORDS + SHAPES, 16


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], str, float]]:
    """Leaf blocks of a page: names on the tag path, text, share of it in links."""
    path: list[tuple[str, list[str]]] = []
    texts: list[str] = []
    linked, in_link, at, size = 0, False, 0, len(page)

    def leave() -> Iterator[tuple[tuple[str, ...], str, float]]:
        nonlocal linked
        text = " ".join(html.unescape("".join(texts)).split())
        if text and not any(tag in HIDDEN for tag, _ in path):
            yield tuple(name for _, names in path for name in names), text, min(1.0, linked / len(text))
        texts.clear()
        linked = 0

    while at < size:
        found = TAG.search(page, at)
        text = page[at:found.start() if found else size]
        texts.append(text)
        linked += len(text) if in_link else 0
        if not found:
            break
        at, tag = found.end(), (found[2] or "").lower()
        if tag == "a":
            in_link = not found[1]
        if not tag or tag in INLINE:
            continue
        yield from leave()
        in_link = False
        if found[1]:
            for depth in range(len(path) - 1, -1, -1):
                if path[depth][0] == tag:
                    del path[depth:]
                    break
        elif tag in RAW:
            closing = re.compile(rf"</{re.escape(tag)}\b", re.I).search(page, at)
            end = page.find(">", closing.end()) if closing else -1
            at = end + 1 if end >= 0 else size
        elif tag not in VOID:
            if tag == "body":
                path.clear()
            while path and path[-1][0] in ENDS_PARAGRAPH and (path[-1][0] == "p" or path[-1][0] == tag):
                path.pop()
            names = [tag] + ["." + w.lower() for value in NAME.findall(found[3]) for w in PART.findall(value)]
            path.append((tag, names))
    yield from leave()


@lru_cache(maxsize=100_000)
def path_slots(path: tuple[str, ...]) -> np.ndarray:
    """Hashed features of a tag path, two for each name, so that few names look alike."""
    return np.array([zlib.crc32(f"{k}{name}".encode()) % PATHS for name in (path or ("",)) for k in (1, 2)])


def vectors(found: list[tuple[tuple[str, ...], str, float]]) -> np.ndarray:
    """One row for each block: tag path, hashed words, length, links and punctuation."""
    out = np.zeros((len(found), INPUTS), np.float32)
    slots = [path_slots(path) for path, _, _ in found]
    out[np.repeat(np.arange(len(found)), [len(s) for s in slots]), np.concatenate(slots)] = 1
    hashes, counts = bt.hashed_words(pa.array([text for _, text, _ in found], pa.string()))
    slot = np.repeat(np.arange(len(found)) * WORDS, counts) + (hashes >> np.uint64(59)).astype(np.int64)
    words = np.bincount(slot, minlength=len(found) * WORDS).reshape(-1, WORDS)
    out[:, PATHS:PATHS + WORDS] = words / np.maximum(counts, 1)[:, None]
    out[:, -4] = np.log1p(counts) / 5
    out[:, -3] = [share for _, _, share in found]
    out[:, -2] = [text[-1] in ".!?\"”»" for _, text, _ in found]
    out[:, -1] = 1
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def run_lstm(inputs: np.ndarray, mask: np.ndarray, w: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each step of (steps, pages, inputs), and what training needs of them."""
    steps, pages, _ = inputs.shape
    h = c = np.zeros((pages, UNITS), np.float32)
    given, states, seen = inputs @ w, np.zeros((steps, pages, UNITS), np.float32), []
    for t in range(steps):
        gates = given[t] + h @ u
        i, f, o = (sigmoid(gates[:, k * UNITS:(k + 1) * UNITS]) for k in range(3))
        g, on = np.tanh(gates[:, 3 * UNITS:]), mask[t][:, None]
        new = f * c + i * g
        seen.append((h, c, i, f, o, g, new))
        c = np.where(on, new, c)
        h = np.where(on, o * np.tanh(new), h)
        states[t] = h
    return states, seen


def back_lstm(inputs: np.ndarray, mask: np.ndarray, u: np.ndarray, seen: list, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the weights by going back through the steps."""
    dh = dc = np.zeros_like(seen[0][0])
    dgates, du = np.zeros((*wanted.shape[:2], 4 * UNITS), np.float32), np.zeros_like(u)
    for t in range(len(seen) - 1, -1, -1):
        h, c, i, f, o, g, new = seen[t]
        on, tanh = mask[t][:, None], np.tanh(new)
        dh = dh + wanted[t]
        inner = (dc + dh * o * (1 - tanh ** 2)) * on
        d = np.concatenate([inner * g * i * (1 - i), inner * c * f * (1 - f), dh * on * tanh * o * (1 - o), inner * i * (1 - g ** 2)], 1)
        dgates[t], du = d, du + h.T @ d
        dh, dc = d @ u.T + dh * ~on, inner * f + dc * ~on
    return np.einsum("tpi,tpg->ig", inputs, dgates, optimize=True), du


def pad(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    steps = max(map(len, pages))
    inputs, mask = np.zeros((steps, len(pages), INPUTS), np.float32), np.zeros((steps, len(pages)), bool)
    for k, page in enumerate(pages):
        inputs[:len(page), k], mask[:len(page), k] = page, True
    return inputs, mask


def turn(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Each page's steps from last to first; the padding stays behind them."""
    at, sizes = np.arange(len(mask))[:, None], mask.sum(0)
    return np.take_along_axis(values, np.where(mask, sizes - 1 - at, at)[:, :, None], 0)


def label(weights: list[np.ndarray], pages: list[np.ndarray]) -> list[np.ndarray]:
    """Log-odds of each block of each page to be article text."""
    w1, u1, w2, u2, v = weights
    inputs, mask = pad(pages)
    forward, backward = run_lstm(inputs, mask, w1, u1)[0], turn(run_lstm(turn(inputs, mask), mask, w2, u2)[0], mask)
    odds = np.concatenate([forward, backward, inputs], 2) @ v
    return [odds[:len(page), k] for k, page in enumerate(pages)]


# Containers of made-up training pages by the part of a page they hold.
ARTICLE = """
article|main|main id="content"|div class="post-content"|div class="article-body"|div id="main"|section class="story"|
div class="entry"|div class="content"|article class="post"|div role="main"|div class="text"
""".replace("\n", "").split("|")
AROUND = {
    "menu": 'nav|ul class="menu"|div id="navigation"|div class="nav-bar"|nav class="breadcrumb"|div role="navigation"',
    "top": 'header|div id="header"|div class="top-bar"|div class="masthead"|div role="banner"',
    "side": 'aside|div class="sidebar"|div id="sidebar"|div class="related"|div class="widget"|section class="recommended"',
    "notice": 'div class="cookie-notice"|div id="cookie-banner"|div class="notice"|div class="alert"|div class="consent"|div class="popup"',
    "advert": 'div class="ad"|div class="ads"|div class="advert"|div class="banner-ad"|div class="sponsored"|div class="promo"|div id="advertisement"',
    "form": 'form|form class="search"|form class="newsletter"|div class="subscribe"|div class="login"|form action="/login"',
    "comments": 'div class="comments"|section id="comments"|div class="comment"|ol class="comment-list"|div class="discussion"|div class="replies"',
    "share": 'div class="share"|div class="social"|ul class="share-links"|div class="tags"',
    "bottom": 'footer|div id="footer"|div class="footer"|div role="contentinfo"|div class="copyright"',
}
BEFORE, INSIDE, AFTER = ("top", "menu", "notice", "advert", "form"), ("advert", "share", "side"), (
    "comments", "side", "form", "advert", "share", "notice", "bottom")


def made_up_page(rng: np.random.Generator) -> tuple[str, list[bool]]:
    """A page of random words in a common layout, and for each block whether it is article text."""
    labels: list[bool] = []

    def words(low: int, high: int) -> str:
        made = ["".join(rng.choice(list("abcdefghilmnoprstuvé"), rng.integers(1, 9))) for _ in range(rng.integers(low, high))]
        return " ".join(made).capitalize()

    def element(opened: str, inner: str) -> str:
        return f"<{opened}>{inner}</{opened.split()[0]}>"

    def other(kind: str) -> str:
        own, style = rng.choice(AROUND[kind].split("|")), rng.random()
        n = int(rng.integers(1, 7))
        if kind in ("menu", "share") or style < 0.25:
            labels.extend([False] * n)
            return element(own, "<ul>" + "".join(f'<li><a href="/">{words(1, 4)}</a></li>' for _ in range(n)) + "</ul>")
        if kind in ("comments", "side") or style < 0.5:
            labels.extend([False] * n)
            return element(own, "".join(element(rng.choice(["p", "div", "h3"]), words(2, 40) + ".") for _ in range(n)))
        labels.append(False)
        return element(own, rng.choice(["", "&copy; "]) + words(1, 25) + rng.choice(["", "."]))

    def some(kinds: tuple[str, ...], share: float) -> str:
        return "".join(other(k) for k in kinds if rng.random() < share)

    page = some(BEFORE, 0.5)
    inner = ""
    if rng.random() < 0.85:
        inner += element(rng.choice(["h1", "h2"]), words(2, 14))
        labels.append(True)
    for _ in range(rng.integers(0 if inner else 1, 12)):
        if rng.random() < 0.06:
            inner += some(INSIDE, 0.4)
        if rng.random() < 0.15:
            n = int(rng.integers(1, 5))
            inner += "<ul>" + "".join(f"<li>{words(2, 15)}</li>" for _ in range(n)) + "</ul>"
            labels.extend([True] * n)
        else:
            inner += element(rng.choice(["p"] * 8 + ["h2", "blockquote", "div", "pre"]), words(1, 60) + rng.choice([".", ".", ""]))
            labels.append(True)
    page += element(rng.choice(ARTICLE), inner)
    page += some(AFTER, 0.5)
    if rng.random() < 0.3:
        page = element(rng.choice(['div class="container"', 'div id="page"', 'div class="wrapper"']), page)
    return f"<html><head><title>x</title></head><body>{page}</body></html>", labels


@lru_cache(maxsize=1)
def train_labeller(n_pages: int = 1000, rounds: int = 8, seed: int = 5) -> list[np.ndarray]:
    """Weights of both directions and the output, fitted by Adam on made-up pages."""
    rng = np.random.default_rng(seed)
    pages = [made_up_page(rng) for _ in range(n_pages)]
    inputs = [vectors(list(blocks(page))) for page, _ in pages]
    targets = [np.array(labels, np.float32) for _, labels in pages]
    shapes = [(INPUTS, 4 * UNITS), (UNITS, 4 * UNITS)] * 2 + [(2 * UNITS + INPUTS,)]
    weights = [(rng.standard_normal(s) * 0.1).astype(np.float32) for s in shapes]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for round_ in range(rounds):
        for batch in np.array_split(rng.permutation(n_pages), n_pages // 50):
            x, mask = pad([inputs[k] for k in batch])
            wanted = np.zeros(mask.shape, np.float32)
            for k, page in enumerate(batch):
                wanted[:len(targets[page]), k] = targets[page]
            w1, u1, w2, u2, v = weights
            turned = turn(x, mask)
            (ahead, seen1), (back, seen2) = run_lstm(x, mask, w1, u1), run_lstm(turned, mask, w2, u2)
            joint = np.concatenate([ahead, turn(back, mask), x], 2)
            error = (sigmoid(joint @ v) - wanted) * mask / mask.sum()
            into = error[:, :, None] * v[:2 * UNITS]
            slopes = [*back_lstm(x, mask, u1, seen1, into[:, :, :UNITS]),
                      *back_lstm(turned, mask, u2, seen2, turn(into[:, :, UNITS:], mask)), np.einsum("tp,tpi->i", error, joint)]
            step += 1
            for k, slope in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope ** 2
                rate = 0.01 * (1 - round_ / rounds)
                weights[k] -= (rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return weights


def main_texts(pages: list[str | None], weights: list[np.ndarray]) -> list[str]:
    """The article blocks of each page, joined by one space."""
    found = [list(blocks(page)) if page else [] for page in pages]
    filled = sorted((k for k, f in enumerate(found) if f), key=lambda k: len(found[k]))
    out = [""] * len(pages)
    at = 0
    while at < len(filled):
        n = max(1, min(256, 20_000 // len(found[filled[at]])))
        own = filled[at:at + n]
        for k, odds in zip(own, label(weights, [vectors(found[k]) for k in own])):
            out[k] = " ".join(text for (_, text, _), o in zip(found[k], odds) if o > 0)
        at += n
    return out


def extract_text(pages: DataFrame, weights: list[np.ndarray], page: str = "html") -> DataFrame:
    """(page, text): all columns of ``pages`` as a struct, and the main text of every row."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in bt.chunks(batches, "html", bt.SLICE_BYTES):
            text = main_texts(part.column("html").to_pylist(), weights)
            yield pa.RecordBatch.from_arrays([part.column("page"), pa.array(text, pa.string())], ["page", "text"])

    rest = F.struct(*[pages[f"`{c}`"] for c in pages.columns if c != page])
    rows = pages.select(rest.alias("page"), pages[f"`{page}`"].alias("html"))
    return rows.mapInArrow(extract, f"page {rows.schema['page'].dataType.simpleString()}, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages, train_labeller()).select("page.page_id", "page.url", "text", F.char_length("text").cast("long").alias("n_chars"))
