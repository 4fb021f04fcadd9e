"""Byte-pair encoding of whole texts, and decoding back, for tokenizers with word ends.

Encoding works on the distinct words of a piece of the partition at once. An
index maps each adjacent pair of symbols to all its positions; the pairs whose
merges are known are applied in ascending order of rank, each at all its
positions, and the index gains the pairs that every merge makes next to it.
White space always ends a word, so what stands between it is looked up in a
memo of bounded size, and only what is new there is cut into words and merged.
"""

from __future__ import annotations

import heapq
import json
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from paddock.llm.batches import text_of, with_columns

# What a memo may hold before it starts anew: chunks, and letters of chunks or words.
MEMO = 150_000
MOST_LETTERS = 2_000_000
AT_ONCE = 5_000
CHUNKS_AT_ONCE = 20_000
PIECE = 1 << 20


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Bytes that print stand for themselves; the others take, in order, the code
    points from 256 on.
    """
    printing = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printing]
    return {b: chr(b) for b in printing} | {b: chr(256 + i) for i, b in enumerate(others)}


class Memo:
    """Runs of numbers, each known by a text and by its place."""

    def __init__(self):
        self.number: dict[str, int] = {}
        self.letters = 0
        self.values = np.zeros(0, np.int32)
        self.bounds = np.zeros(1, np.int64)

    def add(self, texts: list[str], values: np.ndarray, sizes: np.ndarray) -> None:
        self.number.update(zip(texts, range(len(self.number), len(self.number) + len(texts))))
        self.letters += sum(map(len, texts))
        self.values = np.concatenate([self.values, values])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])

    def rows(self, texts: list[str]) -> np.ndarray:
        return np.array([self.number[t] for t in texts], np.int64)

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The runs of these rows end to end, and where each ends, from 0 on."""
        starts = self.bounds[rows]
        sizes = self.bounds[rows + 1] - starts
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.values[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)], ends


class WordBpe:
    """A vocabulary file's ids, merge ranks and special texts."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix") or spec["decoder"]:
            raise ValueError(f"{path}: only BPE with a word-end suffix and no decoder is supported")
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # Two neighbours as one number, the rank of their merge, and the token that each rank makes.
        self.rank = {vocab[a] << 20 | vocab[b]: rank for rank, (a, b) in enumerate(model["merges"])}
        self.pairs = np.array(sorted(self.rank), np.int64)
        self.pair_ranks = np.array([self.rank[pair] for pair in self.pairs.tolist()])
        self.parts = [(vocab[a], vocab[b]) for a, b in model["merges"]]
        self.made = [vocab[a + b] for a, b in model["merges"]]
        if len(set(self.made)) < len(self.made):
            raise ValueError(f"{path}: two merges make the same token")
        letters = byte_letters()
        self.inner = [vocab[letters[b]] for b in range(256)]
        self.last = [vocab[letters[b] + end] for b in range(256)]
        names = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        self.tokens = pa.array([names.get(i, "") for i in range(max(names) + 1)])
        # The vocabulary's own way to cut lower-cased text into words.
        word = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
        self.word, self.word_or_edge = regex.compile(word), regex.compile(word + r"|\n")
        self.blank = regex.compile(r"\p{White_Space}+")
        self.special_text = regex.compile("|".join(map(regex.escape, self.special)) or "(?!)")
        self.forget()

    def forget(self) -> None:
        """Start anew what is known of chunks, as numbers of words, and of words, as ids."""
        self.chunks, self.words = Memo(), Memo()
        self.words.add(list(self.special), np.array(list(self.special.values()), np.int32),
                       np.ones(len(self.special), np.int64))

    def split(self, text: str) -> list[str]:
        """The words of a text in order; special texts stay whole."""
        out, at = [], 0
        for found in self.special_text.finditer(text):
            out += self._plain(text[at:found.start()])
            out.append(found[0])
            at = found.end()
        return out + self._plain(text[at:])

    def _plain(self, text: str) -> list[str]:
        return self.word.findall(self._lower(text))

    @staticmethod
    def _lower(text: str) -> str:
        if not text.isascii():
            # Letters are lowered one by one: no special form for a final sigma.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower()

    def split_each(self, chunks: list[str]) -> tuple[list[str], np.ndarray]:
        """The words of texts without white space, end to end, and how many each has."""
        together = "\n".join(chunks)
        if not chunks or self.special_text.search(together):
            split = [self.split(c) for c in chunks]
            return [w for s in split for w in s], np.array([len(s) for s in split], np.int64)
        found = self.word_or_edge.findall(self._lower(together))
        edges = np.array([-1, *(i for i, w in enumerate(found) if w == "\n"), len(found)], np.int64)
        return [w for w in found if w != "\n"], np.diff(edges) - 1

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text."""
        if pc.any(pc.match_substring_regex(texts, r"[\x1C-\x1F]")).as_py():
            # Separators that are white space to Arrow but not to the vocabulary.
            chunks = pa.array([self.blank.split(t) for t in texts.to_pylist()], pa.list_(pa.string()))
        else:
            chunks = pc.utf8_split_whitespace(texts)
        coded = chunks.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [c for c in distinct if c not in self.chunks.number]
        if self.words.letters > MOST_LETTERS:
            self.forget()
            new = distinct
        elif self.chunks.letters > MOST_LETTERS or len(self.chunks.number) + len(new) > MEMO:
            self.chunks = Memo()  # words cost more to merge anew than chunks to cut
            new = distinct
        for begin in range(0, len(new), CHUNKS_AT_ONCE):
            some = new[begin:begin + CHUNKS_AT_ONCE]
            split, sizes = self.split_each(some)
            words = list(dict.fromkeys(w for w in split if w not in self.words.number))
            for at in range(0, len(words), AT_ONCE):
                self._learn(words[at:at + AT_ONCE])
            self.chunks.add(some, self.words.rows(split).astype(np.int32), sizes)
        words, per_chunk = self.chunks.take(self.chunks.rows(distinct)[coded.indices.to_numpy()])
        ids, per_word = self.words.take(words)
        firsts = np.concatenate([[0], np.cumsum(chunks.value_lengths().to_numpy().astype(np.int64))])
        return pa.ListArray.from_arrays(pa.array(per_word[per_chunk[firsts]].astype(np.int32)), pa.array(ids))

    def _learn(self, new: list[str]) -> None:
        """Merge all new words together through the pair occurrence index."""
        symbols: list[int] = []
        firsts = [0]
        inner, last = self.inner, self.last
        for word in new:
            raw = word.encode()
            symbols += [inner[b] for b in raw[:-1]]
            symbols += last[raw[-1]], -1  # no pair spans two words
            firsts.append(len(symbols))
        symbols.append(-1)
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        both = np.array(symbols, np.int64)
        both = both[:-1] << 20 | both[1:]
        near = np.minimum(np.searchsorted(self.pairs, both), len(self.pairs) - 1)
        at = np.flatnonzero(self.pairs[near] == both)
        ranks = self.pair_ranks[near[at]]
        order = np.argsort(ranks, kind="stable")
        active, firsts_of = np.unique(ranks[order], return_index=True)
        at, active, firsts_of = at[order].tolist(), active.tolist(), [*firsts_of.tolist(), len(order)]
        index = {rank: at[a:b] for rank, a, b in zip(active, firsts_of, firsts_of[1:])}
        find = self.rank.get
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            (left, right), made, places = self.parts[rank], self.made[rank], index.pop(rank)
            places.sort()
            for at in places:
                follower = after[at]
                if symbols[at] != left or symbols[follower] != right:
                    continue  # an earlier merge took one of the two
                symbols[at] = made
                symbols[follower] = -2
                following = after[at] = after[follower]
                before[following] = at
                previous = before[at]
                near = find(symbols[previous] << 20 | made)
                if near is not None:
                    if near in index:
                        index[near].append(previous)
                    else:
                        index[near] = [previous]
                        heapq.heappush(active, near)
                near = find(made << 20 | symbols[following])
                if near is not None:
                    if near in index:
                        index[near].append(at)
                    else:
                        index[near] = [at]
                        heapq.heappush(active, near)
        symbols.pop()
        left_over = np.array(symbols, np.int32)
        merged = left_over >= 0
        self.words.add(new, left_over[merged], np.add.reduceat(merged, firsts[:-1], dtype=np.int64))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Each id's token, joined by one space: what a vocabulary without a decoder gives."""
        tokens = pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values))
        return pc.binary_join(tokens, " ")


_loaded: dict[str, WordBpe] = {}


def load(path: str) -> WordBpe:
    """The tokenizer of a file, read once in each Python process."""
    if path not in _loaded:
        _loaded[path] = WordBpe(path)
    return _loaded[path]


def encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as an array column.

    The ids are those of the tokenizers library for the same file; characters
    that only one of the two knows, from the newest Unicode versions, can differ.
    ``tokenizer`` is the path of a vocabulary file that every executor can
    open. NULL and empty texts have no tokens; special texts inside a document
    become their special ids. A column already named ``ids`` is replaced.
    """
    def start():
        bpe = load(tokenizer)

        def run(piece):
            return [bpe.encode(text_of(piece, text))]
        run.release = bpe.forget
        return run
    return with_columns(docs, T.StructType().add(ids, T.ArrayType(T.IntegerType())), start, PIECE)


def encode_and_decode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids",
                      decoded: str = "decoded") -> DataFrame:
    """Both at once, as ``encode`` and ``decode`` do it: a task then needs one Python worker, not two."""
    def start():
        bpe = load(tokenizer)

        def run(piece):
            lists = bpe.encode(text_of(piece, text))
            return [lists, bpe.decode(lists)]
        run.release = bpe.forget
        return run
    fields = T.StructType().add(ids, T.ArrayType(T.IntegerType())).add(decoded, T.StringType())
    return with_columns(docs, fields, start, PIECE)


def decode(encoded: DataFrame, tokenizer: str, ids: str = "token_ids",
           text: str = "decoded") -> DataFrame:
    """Add the text that each array of token ids stands for; NULL arrays give empty text."""
    def start():
        bpe = load(tokenizer)

        def run(piece):
            lists = piece.column(piece.schema.get_field_index(ids))
            if lists.null_count or lists.offset:
                lists = pa.array([x or [] for x in lists.to_pylist()], pa.list_(pa.int32()))
            return [bpe.decode(lists)]
        return run
    return with_columns(encoded, T.StructType().add(text, T.StringType()), start, PIECE)
