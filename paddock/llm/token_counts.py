"""Token counts that follow edits without encoding a document again.

Each document has a tree over its text, cut into leaves of whole pre-tokens,
whose nodes hold the characters and tokens below them. An edit finds its
leaves by character position, encodes only these and as much after them as it
takes to meet an old pre-token boundary again, and updates the sums above.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from paddock.llm.batches import text_of, with_columns

# How byte-level vocabularies cut text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 16
# The longest contraction: this many characters after a mark decide where its pre-token ends.
AHEAD = 2
MEMO = 500_000


class Counter:
    """Tokens of single pre-tokens under a rank file, with a memo of bounded size."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.cut = regex.compile(PATTERN).findall
        self.memo: dict[str, int] = {}

    def count(self, parts: list[str]) -> list[int]:
        """The number of tokens of each text that begins and ends between pre-tokens."""
        if len(self.memo) > MEMO:
            self.memo = {}
        known = self.memo
        new = [p for p in parts if p not in known]
        if new:
            known.update(zip(new, map(len, map(self.encoding.encode_ordinary, new))))
        return [known[p] for p in parts]

    def chunks(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Each text in chunks of whole pre-tokens: their lengths in characters and in tokens.

        A space between two other characters always begins a pre-token, so
        texts are cut there and equal chunks are counted once. Texts with other
        spaces are cut into single pre-tokens.
        """
        parts = pc.split_pattern(texts, " ")
        flat = parts.flatten()
        coded = flat.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        tokens = np.array(self.count([" " + p for p in distinct]), np.int64)[coded.indices.to_numpy()]
        odd = np.array([not p or p[0].isspace() or p[-1].isspace() for p in distinct], bool)[coded.indices.to_numpy()]
        sizes = pc.utf8_length(flat).to_numpy().astype(np.int64) + 1
        ends = np.concatenate([[0], np.cumsum(parts.value_lengths().to_numpy().astype(np.int64))])
        out = []
        for i, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
            if odd[a:b].any():
                single = self.cut(texts[i].as_py())
                out.append((np.array([len(p) for p in single], np.int64), np.array(self.count(single), np.int64)))
            else:
                size, count = sizes[a:b].copy(), tokens[a:b].copy()
                size[0] -= 1  # nothing stands before the first chunk
                count[0] = self.count([flat[a].as_py()])[0]
                out.append((size, count))
        return out


class TokenTree:
    """One document's leaves, and the sums of characters and tokens above them."""

    def __init__(self, counter: Counter, text: str, sizes: np.ndarray, counts: np.ndarray):
        self.counter = counter
        self.encoded = 0
        self._build(text, sizes, counts)

    def _build(self, text: str, sizes: np.ndarray, counts: np.ndarray) -> None:
        ends = np.cumsum(sizes)
        firsts = np.arange(0, max(1, len(sizes)), LEAF)
        cuts = [0, *ends[firsts[1:] - 1].tolist(), len(text)]
        self.leaves = [text[a:b] for a, b in zip(cuts, cuts[1:])]
        self.base = 1 << (len(self.leaves) - 1).bit_length()
        self.sums = np.zeros((2 * self.base, 2), np.int64)
        here = self.sums[self.base:self.base + len(self.leaves)]
        here[:, 0] = np.diff(cuts)
        here[:, 1] = np.add.reduceat(counts, firsts) if len(sizes) else 0
        level = self.base
        while level > 1:
            self.sums[level // 2:level] = self.sums[level:2 * level:2] + self.sums[level + 1:2 * level:2]
            level //= 2

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def text(self) -> str:
        return "".join(self.leaves)

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf that holds the character at this position, and the position within it."""
        node = 1
        while node < self.base:
            node *= 2
            if at >= self.sums[node, 0] and self.sums[node + 1, 0]:
                at -= int(self.sums[node, 0])
                node += 1
        return node - self.base, at

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        self.leaves[leaf] = text
        node = self.base + leaf
        change = np.array([len(text), tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def _around(self, leaf: int, step: int) -> int | None:
        """The next leaf with text in a direction."""
        leaf += step
        while 0 <= leaf < len(self.leaves) and not self.leaves[leaf]:
            leaf += step
        return leaf if 0 <= leaf < len(self.leaves) else None

    def _ahead(self, leaf: int) -> str:
        """The first characters after a leaf."""
        text = ""
        while len(text) < AHEAD and (after := self._around(leaf, 1)) is not None:
            leaf, text = after, text + self.leaves[after]
        return text[:AHEAD]

    def edit(self, at: int, removed: int, added: str) -> None:
        """Replace ``removed`` characters from position ``at`` by ``added``; both are kept within the text."""
        size = int(self.sums[1, 0])
        at = min(max(0, at), size)
        removed = min(max(0, removed), size - at)
        first, offset = self._find(at)
        last, end = self._find(at + removed)
        # The pre-token before the edit may grow into it, so the leaf before belongs to the context.
        begin, lead = first, ""
        while len(lead) < AHEAD and (before := self._around(begin, -1)) is not None:
            begin, lead = before, self.leaves[before] + lead
        new = lead + self.leaves[first][:offset] + added + self.leaves[last][end:]
        settled = len(new) - len(self.leaves[last][end:])  # from here on the text is as it was
        while True:
            follower = self._around(last, 1)
            parts = self.counter.cut(new + self._ahead(last))
            ends = np.cumsum([len(p) for p in parts])
            if follower is None or len(new) in ends and settled < len(new):
                break  # the old boundary after the region is a boundary again
            new += self.leaves[follower]
            last = follower
        parts = parts[:int(np.searchsorted(ends, len(new))) + 1] if parts and new else []
        tokens = sum(self.counter.count(parts))
        self.encoded += len(parts)
        for leaf in range(begin, last + 1):
            self._set(leaf, new if leaf == begin else "", tokens if leaf == begin else 0)
        if len(parts) > 8 * LEAF:  # the leaf has outgrown the others
            text = self.text()
            self._build(text, *self.counter.chunks(pa.array([text]))[0])


_loaded: dict[str, Counter] = {}


def load(path: str) -> Counter:
    """The counter of a rank file, read once in each Python process."""
    if path not in _loaded:
        _loaded[path] = Counter(path)
    return _loaded[path]


def count_through_edits(docs: DataFrame, ranks: str, text: str = "text", edits: str = "edits") -> DataFrame:
    """Count each whole text's tokens before and after its edits.

    ``edits`` is an array of (at, removed, added), applied in order; positions
    count characters of the text as the edits before have left it, and reach
    no further than its end. Adds n_tokens_before, n_tokens, edited_text, and
    pretokens_encoded, the number that the edits made necessary to encode.
    NULL texts are empty; NULL edits change nothing. Columns of these names
    are replaced.
    """
    def start():
        counter = load(ranks)

        def run(piece):
            texts = text_of(piece, text)
            measured, texts = counter.chunks(texts), texts.to_pylist()
            changes = piece.column(piece.schema.get_field_index(edits)).to_pylist()
            out = []
            for i, change in enumerate(changes):
                tree = TokenTree(counter, texts[i], *measured[i])
                was = tree.tokens
                for edit in change or []:
                    if edit is not None:
                        tree.edit(edit["at"] or 0, edit["removed"] or 0, edit["added"] or "")
                out.append((was, tree.tokens, tree.text(), tree.encoded))
            return [pa.array(x, t) for x, t in zip(zip(*out) if out else [()] * 4,
                                                    (pa.int64(), pa.int64(), pa.string(), pa.int64()))]
        return run
    fields = (T.StructType().add("n_tokens_before", T.LongType()).add("n_tokens", T.LongType())
              .add("edited_text", T.StringType()).add("pretokens_encoded", T.LongType()))
    return with_columns(docs, fields, start)
