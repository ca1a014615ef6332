"""Byte-pair encoding of whole texts by prefix-sharing trie traversal.

A text is split into words, and most words repeat.  The distinct new words of a
batch are walked as a trie: in sorted order, a word keeps the states of the
prefix that it shares with the word before it, so every trie node is computed
once.  The state of a node is the last token of the encoding of its prefix.  That
is enough, because the encoding of a prefix is the encoding of the prefix without
its last token, followed by that token.  Which token is last follows from a test
of neighbouring tokens: two tokens can stand side by side if no merge across
their border would have come before the merges that built them.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

WORD_END = "</w>"
# The vocabulary's word split for texts whose only characters are ASCII and accented Latin letters.
# Other texts are normalised and split by the rules in the vocabulary file, which is slower.
PLAIN_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
NOT_PLAIN = re.compile("[^\t-\r -~À-ÖØ-öø-ž]")
CACHE_WORDS = 150_000
CHUNK_CHARS = 1_000_000
MAX_PAIRS = 250_000
NEVER = 1 << 60


def byte_symbols() -> dict[int, str]:
    """One printable character for each byte: itself where printable, else one from 256 upwards, in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


class WordEncoder:
    """A vocabulary with word ends, and the trie walk that encodes words with it."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.names = {i: t for t, i in self.vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ranks: dict[tuple[str, str], int] = {}
        self.parts: dict[str, tuple[str, str, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.ranks[left, right] = rank
            self.parts.setdefault(left + right, (left, right, rank))
        self.longest = max(len(t.removesuffix(WORD_END)) for t in self.parts)
        self.rules = Tokenizer.from_file(path)
        self.to_bytes = {ord(s): b for b, s in byte_symbols().items()}
        self.to_symbols = str.maketrans({chr(b): s for b, s in byte_symbols().items()})
        self.pairs: dict[tuple[str, str], bool] = {}
        self.edges: dict[tuple[str, int], list[tuple[str, int]]] = {}
        self.ids: dict[str, str] = {}
        self.tokens: dict[str, str] = {}

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The parts that lie at one edge of a token while it is built, each with the rank of the merge that ends it."""
        key = (token, side)
        if key not in self.edges:
            chain, until = [], NEVER
            part = token
            while True:
                chain.append((part, until))
                if part not in self.parts:
                    break
                left, right, until = self.parts[part]
                part = (left, right)[side]
            self.edges[key] = chain
        return self.edges[key]

    def _compatible(self, left: str, right: str) -> bool:
        """Whether the two tokens stay apart: no merge across their border comes before their own merges."""
        known = self.pairs.get((left, right))
        if known is None:
            known = True
            for a, a_until in self._edge(left, 1):
                for b, b_until in self._edge(right, 0):
                    rank = self.ranks.get((a, b))
                    if rank is not None and rank < a_until and rank <= b_until:
                        known = False
            if len(self.pairs) > MAX_PAIRS:
                self.pairs.clear()
            self.pairs[left, right] = known
        return known

    def _last_token(self, text: str, size: int, states: list[str], end: str = "") -> str:
        """The last token of the encoding of the first ``size`` symbols, given the states of all shorter prefixes.

        Exactly one token fits, and it is usually short, so short ones are tried first.
        """
        vocab, pairs = self.vocab, self.pairs
        for start in range(size - 1, size - self.longest - 1 if size > self.longest else -1, -1):
            token = text[start:size] + end
            if token in vocab:
                if not start:
                    return token
                fits = pairs.get((states[start], token))
                if fits or fits is None and self._compatible(states[start], token):
                    return token
        raise ValueError(f"no token ends {text[:size]!r}")

    def learn(self, words: set[str]) -> None:
        """Encode words that are not known yet, sharing the work of common prefixes."""
        spelled = sorted([(w if w.isascii() else w.encode("utf-8", "surrogatepass").decode("latin-1")).translate(self.to_symbols), w] for w in words)
        before, states, last_token, vocab = "", [""], self._last_token, self.vocab
        for text, word in spelled:
            inner = len(text) - 1
            shared = 0
            for a, b in zip(before, text):
                if a != b:
                    break
                shared += 1
            del states[shared + 1 :]
            for size in range(len(states), inner + 1):
                states.append(last_token(text, size, states))
            before = text[:inner]
            tokens = [last_token(text, inner + 1, states, WORD_END)]
            at = inner + 1 + len(WORD_END) - len(tokens[0])
            while at:
                tokens.append(states[at])
                at -= len(states[at])
            tokens.reverse()
            self.tokens[word] = " ".join(tokens)
            self.ids[word] = " ".join([str(vocab[t]) for t in tokens])

    def encode_many(self, texts: list[str]) -> Iterator[tuple[str, str]]:
        """For each text its ids and its tokens, both joined by single spaces."""
        split = [self.split(t) for t in texts]
        new = set().union(*split) if split else set()
        if len(self.ids) + len(new) > CACHE_WORDS:
            self.ids = {w: v for w, v in self.ids.items() if w in new}
            self.tokens = {w: v for w, v in self.tokens.items() if w in new}
        self.learn(new.difference(self.ids, self.special))
        ids = self.ids | {t: str(i) for t, i in self.special.items()} if self.special.keys() & new else self.ids
        tokens = self.tokens | {t: t for t in self.special} if self.special.keys() & new else self.tokens
        for words in split:
            yield " ".join(map(ids.__getitem__, words)), " ".join(map(tokens.__getitem__, words))

    def split(self, text: str) -> list[str]:
        """Words of a text: special tokens first, then each stretch between them normalised and split."""
        if "<|" in text and any(t in text for t in self.special):
            parts = re.split("(" + "|".join(map(re.escape, self.special)) + ")", text)
            return [w for p in parts for w in ([p] if p in self.special else self._words(p))]
        return self._words(text)

    def _words(self, text: str) -> list[str]:
        if not NOT_PLAIN.search(text):
            return PLAIN_SPLIT.findall(text.lower())
        pieces = self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(text))
        return [p.translate(self.to_bytes).encode("latin-1").decode("utf-8") for p, _ in pieces]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def chunks(texts: list[str], limit: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """Consecutive texts, together at most ``limit`` characters unless one is longer."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > limit:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with two more columns: ``token_ids`` (array of int) and ``decoded``, the text that they stand for.

    ``vocabulary`` is the path of a BPE file with word ends, readable on every executor.  Decoding joins
    the tokens by one space.  A null or empty text gives no ids and an empty string.  Existing columns of
    these two names are replaced.
    """
    docs = docs.drop("token_ids", "decoded")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(vocabulary)
        for batch in batches:
            at = 0
            for part in chunks(batch["text"].fillna("").tolist()):
                rows = list(encoder.encode_many(part))
                out = batch.iloc[at : at + len(part)].copy()
                at += len(part)
                out["token_ids"] = [np.fromstring(ids, dtype=np.int32, sep=" ") for ids, _ in rows]
                out["decoded"] = [text for _, text in rows]
                yield out

    return docs.mapInPandas(run, StructType([*docs.schema, *StructType.fromDDL("token_ids array<int>, decoded string")]))


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Number of tokens and digests of ids and decoded text: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    digest = lambda s: hashlib.sha256(s.encode("utf-8", "surrogatepass")).hexdigest()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(vocabulary)
        for batch in batches:
            at = 0
            for part in chunks(batch["text"].fillna("").tolist()):
                rows = [(ids.count(" ") + 1 if ids else 0, digest(ids), digest(text)) for ids, text in encoder.encode_many(part)]
                ids = batch["doc_id"].iloc[at : at + len(part)].reset_index(drop=True)
                at += len(part)
                yield pd.concat([ids, pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])], axis=1)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInPandas(
        run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
