"""Byte-pair encoding with forced boundaries.

Two bytes that never stand side by side inside any token of the vocabulary
can't end up in one token, so the text may be cut between them beforehand.
Fragments between such cuts are encoded on their own and then concatenated;
equal fragments are encoded once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructType

# The published split pattern of byte-level vocabularies of this kind.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPACES = " \t\n\v\f\r"
# Fragments remembered by a task; enough for the common words.
MEMORY = 100_000
NO_RANK = 1 << 40


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCoder:
    """Encoder and decoder for a byte-level vocabulary file in JSON."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        byte_of = byte_letters()
        raw = {token: bytes(byte_of[c] for c in token) for token in content["model"]["vocab"]}
        id_of = {raw[token]: i for token, i in content["model"]["vocab"].items()}
        pairs = (x.split(" ") if isinstance(x, str) else x for x in content["model"]["merges"])
        self.byte_ids = np.array([id_of[bytes([b])] for b in range(256)], np.uint32)
        # Mergeable pairs as one number each, sorted, with their ranks and the token that each rank makes.
        merges = [(id_of[raw[a]] << 16 | id_of[raw[b]], id_of[raw[a] + raw[b]]) for a, b in pairs]
        keys = np.array([key for key, _ in merges], np.uint32)
        self.merge_ranks = np.argsort(keys)
        self.merge_keys = keys[self.merge_ranks]
        self.merged = np.array([made for _, made in merges], np.uint32)
        self.added = {x["content"]: x["id"] for x in content["added_tokens"]}
        self.tokens = {i: token for token, i in id_of.items()} | {i: text.encode() for text, i in self.added.items()}
        self.inside = np.zeros((256, 256), bool)
        for token in id_of:
            self.inside[list(token[:-1]), list(token[1:])] = True
        # Characters that stand before white space inside a token, mostly white space themselves.
        texts = [token.decode("utf-8", "replace") for token in id_of if any(c in token for c in SPACES.encode())]
        blank = set(SPACES) | {a for t in texts for a, b in zip(t, t[1:], strict=False) if b in SPACES}
        certain = "\ufffd" not in blank and not any(b in blank and a not in blank for t in texts for a, b in zip(t, t[1:], strict=False))
        kinds = re.escape("".join(sorted(blank)))
        # So a cut between any other character and one of these is certain.
        self.fragments = re.compile(f"[{kinds}]*[^{kinds}]+|[{kinds}]+" if certain else "(?s).+")
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        # Token ids as unsigned 32-bit numbers; lists would take four times the space.
        self.memory: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of neighbouring tokens, NO_RANK for pairs that don't merge."""
        keys = left << np.uint32(16) | right
        at = np.minimum(np.searchsorted(self.merge_keys, keys), len(self.merge_keys) - 1)
        return np.where(self.merge_keys[at] == keys, self.merge_ranks[at], NO_RANK)

    def _merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces, one after another, and the piece that each belongs to.

        In every round each fragment joins all places of its pair of lowest
        rank.  What a merge makes can only merge at a higher rank, so this
        equals joining one place at a time.
        """
        data = np.frombuffer(b"".join(pieces), np.uint8)
        piece = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        cut = (piece[1:] != piece[:-1]) | ~self.inside[data[:-1], data[1:]]
        part = np.concatenate([[0], np.cumsum(cut)])
        piece_of = piece[np.concatenate([[0], np.flatnonzero(cut) + 1])]
        tokens = self.byte_ids[data]
        ranks = np.append(np.where(cut, NO_RANK, self._ranks(tokens[:-1], tokens[1:])), NO_RANK)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(tokens):
            first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            sizes = np.diff(np.append(first, len(tokens)))
            least = np.repeat(np.minimum.reduceat(ranks, first), sizes)
            over = least == NO_RANK
            if over.any():
                done.append((part[over], tokens[over]))
                part, tokens, ranks, least = part[~over], tokens[~over], ranks[~over], least[~over]
                if not len(tokens):
                    break
            hit = ranks == least
            at = np.flatnonzero(hit)
            # Of hits side by side, as in a run of one letter, every second one counts.
            start = np.concatenate([[True], at[1:] != at[:-1] + 1])
            run = at[start][np.cumsum(start) - 1]
            at = at[(at - run) % 2 == 0]
            tokens[at] = self.merged[ranks[at]]
            keep = np.ones(len(tokens), bool)
            keep[at + 1] = False
            moved = np.cumsum(keep)[at] - 1
            part, tokens, ranks = part[keep], tokens[keep], ranks[keep]
            changed = np.zeros(len(tokens), bool)
            changed[moved] = changed[np.maximum(moved - 1, 0)] = True
            near = np.flatnonzero(changed)
            after = np.minimum(near + 1, len(tokens) - 1)
            joined = (part[near] == part[after]) & (near != after)
            ranks[near] = np.where(joined, self._ranks(tokens[near], tokens[after]), NO_RANK)
        if not done:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        part, tokens = np.concatenate([p for p, _ in done]), np.concatenate([t for _, t in done])
        by = np.argsort(part, kind="stable")
        return tokens[by], piece_of[part[by]]

    def _learn(self, fragments: list[str]) -> None:
        """Encode fragments not yet in memory."""
        split = [SPLIT.findall(f) for f in fragments]
        pieces = [piece.encode() for found in split for piece in found]
        tokens, piece = self._merge(pieces)
        ends = np.searchsorted(piece, np.cumsum([len(found) for found in split]))
        start, ids = 0, tokens.astype(np.uint32).tobytes()
        for fragment, end in zip(fragments, (4 * ends).tolist(), strict=True):
            self.memory[fragment] = ids[start:end]
            start = end

    def encode_all(self, texts: list[str | None]) -> list[list[int]]:
        """Token ids of each text; the strings of added tokens get their own ids.  Null and empty texts have none."""
        parts: list[list] = []
        for text in texts:
            pieces = self.special.split(text) if text and any(x in text for x in self.added) else [text or ""]
            parts.append([self.added[p] if p in self.added else self.fragments.findall(p) for p in pieces])
        if len(self.memory) > MEMORY:
            self.memory.clear()
        new = {f for own in parts for part in own if isinstance(part, list) for f in part} - self.memory.keys()
        if new:
            self._learn(list(new))
        out = []
        for own in parts:
            ids: list[int] = []
            for part in own:
                if isinstance(part, int):
                    ids.append(part)
                else:
                    ids += np.frombuffer(b"".join(map(self.memory.__getitem__, part)), np.uint32).tolist()
            out.append(ids)
        return out

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


def encode_documents(documents: DataFrame, vocabulary: str, columns: dict[str, tuple[str, Callable]]) -> DataFrame:
    """Encode the column text of each row; keep the other columns.

    ``columns`` maps a new column to its SQL type and to a function of (ids,
    coder) that gives its value; a new column replaces an old one of that name.
    A null text counts as empty.  The vocabulary is read once, by the caller.
    """
    coder = BytePairCoder(vocabulary)
    kept = [c for c in documents.columns if c not in columns]
    fields = [documents.schema[c] for c in kept]
    at = kept.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64() if kind == "long" else pa.string() if kind == "string" else pa.list_(pa.int32()) for kind, _ in columns.values()]
        for batch in batches:
            for start in range(0, batch.num_rows, 250):
                part = batch.slice(start, 250)
                made: list[list] = [[] for _ in columns]
                for ids in coder.encode_all(part.column(at).to_pylist()):
                    for out, (_, function) in zip(made, columns.values(), strict=True):
                        out.append(function(ids, coder))
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, made, types)], names=[*kept, *columns])

    schema = StructType(fields)
    for name, (kind, _) in columns.items():
        schema = schema.add(name, ArrayType(IntegerType()) if kind == "array<int>" else kind)
    return documents.select(*[f"`{c}`" for c in kept]).mapInArrow(run, schema)


def ids_digest(ids: list[int], coder: BytePairCoder) -> str:
    return sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def decoded_digest(ids: list[int], coder: BytePairCoder) -> str:
    return sha256(coder.decode(ids).encode()).hexdigest()
