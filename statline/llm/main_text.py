"""Extracting the main text of web pages with a conditional random field over their text blocks.

A page is read as the sequence of its leaf blocks. A linear-chain model scores each block from
its ancestors' tags, classes and ids and from its text, and each step from one block to the
next; Viterbi decoding finds the best labelling of the whole page. The model is trained on
labelled pages that are composed here from the ways sites mark up articles and what surrounds
them.
"""

from __future__ import annotations

import random
import re
from functools import cache
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from statline.llm.columns import attach, texts

#: Elements whose text is never shown as part of a page.
UNSEEN = {"script", "style", "title", "template", "noscript", "iframe", "svg", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that belong to the running text around them.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
#: A start tag on the left ends an open element on the right.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HASHED = 1 << 16


class _Blocks(HTMLParser):
    """Collects the leaf blocks of a page: text, characters inside links, and open elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.unseen = 0
        self.links = 0
        self.parts: list[str] = []
        self.linked = 0
        self.blocks: list[tuple[str, int, list[tuple[str, tuple[str, ...]]]]] = []

    def flush(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                block = [element for element in self.open if element[0] not in INLINE]
                self.blocks.append((text, self.linked, block))
        self.parts, self.linked = [], 0

    def _pop(self, size: int) -> None:
        for tag, _ in self.open[size:]:
            self.unseen -= tag in UNSEEN
            self.links -= tag == "a"
        del self.open[size:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "br":
                self.parts.append(" ")
            elif tag == "hr":
                self.flush()
            return
        if tag not in INLINE:
            self.flush()
            closes = CLOSES.get(tag, set()) | ({"p"} if tag not in UNSEEN else set())
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in closes:
                    self._pop(i)
                    break
                if self.open[i][0] not in INLINE:
                    break
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        self.open.append((tag, tuple(re.findall(r"[a-z]+", names.lower()))))
        self.unseen += tag in UNSEEN
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and tag not in VOID:
            self.flush()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self._pop(i)
                return
            if tag in INLINE and self.open[i][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0


def leaf_blocks(html: str) -> list[tuple[str, int, list[tuple[str, tuple[str, ...]]]]]:
    """The text blocks of a page in order, with linked characters and enclosing elements."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.blocks


def block_features(text: str, linked: int, ancestors: list[tuple[str, tuple[str, ...]]]) -> list[int]:
    """Hashed features of one block: enclosing elements and the look of its text."""
    names = {f"in {tag}" for tag, _ in ancestors} | {f"name {name}" for _, words in ancestors for name in words}
    words = text.count(" ") + 1
    names |= {
        "any",
        f"tag {ancestors[-1][0] if ancestors else ''}",
        f"words {min(6, words.bit_length())}",
        f"linked {4 * linked // max(1, len(text))}",
        f"ends {text[-1] if text[-1] in '.!?:' else ''}",
    }
    if "©" in text or "all rights reserved" in text.lower():
        names.add("copyright")
    return [crc32(name.encode()) % HASHED for name in names]


def labelled_pages(count: int, seed: int) -> list[tuple[str, list[bool]]]:
    """Pages composed for training, each with one label per block: main text or not."""
    rng = random.Random(seed)
    pick = rng.choice

    def text(least: int, most: int) -> str:
        words = ["".join(pick("abcdefghilmnoprstuvy") for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(least, most))]
        return " ".join(words).capitalize() + pick([".", ".", ".", "!", "?", ""])

    def links(n: int) -> list[str]:
        return [f'<a href="/x">{text(1, 3)}</a>' for _ in range(n)]

    def around() -> tuple[str, int]:
        """Something that is not main text, and its number of blocks."""
        n = rng.randint(1, 6)
        items = "".join(f"<li>{item}</li>" for item in links(n))
        prose = "".join(f"<p>{text(1, 40)}</p>" for _ in range(n))
        name = pick(
            "ad ads advert advertisement banner sponsored promo cookie consent notice popup newsletter subscribe signup "
            "sidebar widget related recommended share social breadcrumb menu navbar footer masthead comments comment "
            "respond disqus login search copyright disclaimer".split()
        )
        return pick(
            [
                (f"<nav><ul>{items}</ul></nav>", n),
                (f'<ul class="{name}">{items}</ul>', n),
                (f"<aside>{prose}</aside>", n),
                (f'<div class="{name}">{text(1, 40)}</div>', 1),
                (f'<div class="{name}">{prose}</div>', n),
                (f'<section id="{name}">{prose}</section>', n),
                (f"<form>{prose}<button>{text(1, 2)}</button></form>", n + 1),
                (f'<div class="{pick(["comments", "comment-list", "responses"])}"><h3>{text(1, 3)}</h3>{prose}</div>', n + 1),
                (f'<div role="{pick(["banner", "navigation", "complementary", "dialog", "alert"])}">{prose}</div>', n),
            ]
        )

    pages = []
    for _ in range(count):
        labels: list[bool] = []
        html = "<html><head><title>x</title></head><body>"

        def surround(least: int, most: int) -> str:
            made = ""
            for _ in range(rng.randint(least, most)):
                part, n = around()
                made += part
                labels.extend([False] * n)
            return made

        if rng.random() < 0.5:
            html += f"<header><p>{text(1, 12)}</p></header>"
            labels.append(False)
        html += surround(0, 3)
        opening, closing = pick(
            [("<article>", "</article>")] * 3
            + [("<main>", "</main>"), ("<main><article>", "</article></main>"), ('<div role="main">', "</div>")]
            + [(f'<div class="{name}">', "</div>") for name in ("content", "post", "entry content", "article body", "story", "text")]
            + [("<div>", "</div>"), ("<table><tr><td>", "</td></tr></table>")]
        )
        plain = opening in ("<div>", "<table><tr><td>")  # only the text itself tells here
        html += opening
        if rng.random() < 0.8:
            html += f"<h1>{text(1, 12)}</h1>"
            labels.append(True)
        for _ in range(rng.randint(1, 10)):
            body = text(15 if plain else 1, 80)
            tag = "p" if plain else pick(["p"] * 8 + ["h2", "h3", "li", "blockquote", "pre", "div", "td", "figcaption"])
            html += f"<{tag}>{body}</{tag}>"
            labels.append(True)
            if rng.random() < 0.08:
                html += surround(1, 1)
        if rng.random() < 0.3:
            html += surround(1, 1)
        html += closing + surround(0, 3)
        if rng.random() < 0.8:
            html += f"<footer>{pick(['© ', '', ''])}{text(1, 40)}</footer>"
            labels.append(False)
        pages.append((html + "</body></html>", labels))
    return pages


class BlockLabeller:
    """The conditional random field: a weight per feature and per pair of neighbouring labels."""

    def __init__(self, pages: list[tuple[str, list[bool]]], steps: int = 150, decay: float = 1e-3) -> None:
        rows = [[block_features(*block) for block in leaf_blocks(html)] for html, _ in pages]
        longest = max(map(len, rows))
        gold = np.zeros((len(rows), longest), int)
        inside = np.zeros((len(rows), longest), bool)
        feature, cell = [], []
        for i, (blocks, (_, labels)) in enumerate(zip(rows, pages)):
            if len(blocks) != len(labels):
                raise ValueError(f"page {i} has {len(blocks)} blocks and {len(labels)} labels")
            gold[i, : len(labels)], inside[i, : len(labels)] = labels, True
            for t, features in enumerate(blocks):
                feature += features
                cell += [i * longest + t] * len(features)
        used, feature = np.unique(feature, return_inverse=True)
        pairs = np.zeros((2, 2))
        both = inside[:, 1:]
        np.add.at(pairs, (gold[:, :-1][both], gold[:, 1:][both]), 1)

        weights = np.zeros(len(used) + 4)
        mean, square = np.zeros_like(weights), np.zeros_like(weights)
        for step in range(1, steps + 1):
            score = np.bincount(cell, weights[feature], gold.size).reshape(gold.shape)
            marginal, expected = self._expected(score, weights[-4:].reshape(2, 2), inside)
            error = ((gold - marginal) * inside).ravel()
            slope = np.r_[np.bincount(feature, error[cell], len(used)), (pairs - expected).ravel()] / len(rows) - decay * weights
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            weights += 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        self.features = np.zeros(HASHED)
        self.features[used] = weights[:-4]
        self.steps = weights[-4:].reshape(2, 2)

    @staticmethod
    def _expected(score: np.ndarray, steps: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over all pages: each block's chance to be main text, and expected steps."""
        pages, longest = score.shape
        emit = np.stack([np.ones_like(score), np.exp(np.clip(score, -30, 30))], axis=2)
        move = np.exp(steps)
        forward, backward = np.ones((pages, longest, 2)), np.ones((pages, longest, 2))
        forward[:, 0] = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, longest):
            forward[:, t] = (forward[:, t - 1] @ move) * emit[:, t]
            forward[:, t] /= forward[:, t].sum(axis=1, keepdims=True)
        for t in range(longest - 2, -1, -1):
            after = (emit[:, t + 1] * backward[:, t + 1]) @ move.T
            backward[:, t] = np.where(inside[:, t + 1, None], after / after.sum(axis=1, keepdims=True), 1.0)
        both = forward * backward
        both /= both.sum(axis=2, keepdims=True)
        joint = forward[:, :-1, :, None] * move * (emit[:, 1:] * backward[:, 1:])[:, :, None, :]
        joint /= joint.sum(axis=(2, 3), keepdims=True)
        return both[:, :, 1], (joint * inside[:, 1:, None, None]).sum(axis=(0, 1))

    def label(self, blocks: list) -> list[bool]:
        """Viterbi decoding: the most probable labels of a whole page."""
        best, back = (0.0, 0.0), []
        (stay, enter), (leave, go_on) = self.steps.tolist()
        for t, block in enumerate(blocks):
            score = float(self.features[block_features(*block)].sum())
            if not t:
                best = (0.0, score)
                continue
            other = max((best[0] + stay, 0), (best[1] + leave, 1))
            main = max((best[0] + enter, 0), (best[1] + go_on, 1))
            back.append((other[1], main[1]))
            best = (other[0], main[0] + score)
        labels = [int(best[1] > best[0])]
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return [bool(label) for label in reversed(labels)] if blocks else []


@cache
def trained(pages: int = 400, seed: int = 11) -> BlockLabeller:
    """The labeller trained on ``pages`` composed pages."""
    return BlockLabeller(labelled_pages(pages, seed))


def extract(df: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of each page: its main blocks in order, joined by newlines.

    Character references are decoded and white space inside a block becomes one space. NULL and
    empty pages, and pages without main text, give an empty text. Every row stays.
    """
    model = trained()

    def start():
        def main(page: str) -> str:
            blocks = leaf_blocks(page)
            return "\n".join(block[0] for block, keep in zip(blocks, model.label(blocks)) if keep)

        return lambda batch: [pa.array([main(page) for page in texts(batch, html)], pa.string())]

    return attach(df, f"`{text}` string", start)
