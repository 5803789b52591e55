"""Byte-level BPE with a segment tree over byte positions.

Each leaf belongs to the token that starts at its byte and holds the rank of the
pair it forms with the next live token; inner nodes hold the least rank below
them, leftmost first.  The root names the next merge, and a merge changes three
leaves, so each costs a logarithmic number of steps.  Short pieces are merged
many at a time in numpy, long ones alone, with the same tree.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable

import numpy as np
import regex
from pyspark.sql import DataFrame

from revlake.llm.rows import add_columns

RANK_FILE = "byte_bpe_50k.tiktoken"
#: How texts are split before merging: contractions, words, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces a task remembers, and the longest piece merged together with others.
REMEMBERED, SHORT = 200_000, 64
NONE = np.iinfo(np.int32).max


class Encoder:
    """Encodes texts by a table of ranks, where the rank of a token is its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(SPLIT).findall
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int64)
        pairs = {(ranks[token[:cut]] << 32) | ranks[token[cut:]]: rank for token, rank in ranks.items()
                 for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks}
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[key] for key in self.pair_keys.tolist()], np.int64)
        self.known: dict[str, bytes] = {}

    @classmethod
    def from_folder(cls, folder: str) -> Encoder:
        """Read the rank file of a tokenizer folder: a base64 token and its rank in each line."""
        with open(os.path.join(folder, RANK_FILE), "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def rank_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge, NONE where there is none."""
        if not len(self.pair_keys):
            return np.full(len(left), NONE, np.int64)
        keys = (left << 32) | right
        place = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[place] == keys, self.pair_ranks[place], NONE)

    def merge_short(self, pieces: list[bytes], width: int) -> list[np.ndarray]:
        """Token ids of pieces of at most ``width`` bytes, a power of two, merged side by side.

        Piece number ``n`` has the places from ``n * wide`` on, one of them spare
        for its end, and its tree the nodes from ``n * 2 * width`` on.
        """
        count, wide = len(pieces), width + 1
        sizes = np.fromiter(map(len, pieces), np.int64, count)
        live = np.arange(wide) < sizes[:, None]
        ids = np.full(count * wide, -1, np.int64)
        ids[live.ravel()] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        live = live.ravel()
        after, before = np.arange(1, count * wide + 1), np.arange(-1, count * wide - 1)
        place = np.flatnonzero(live)
        piece, inner = np.divmod(place, wide)
        tree = np.full((count, 2 * width), NONE, np.int64)
        tree[piece, width + inner] = self.leaves(ids, place, place + 1, inner, width)
        for node in range(width - 1, 0, -1):
            np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])
        tree = tree.ravel()
        root = np.arange(count) * 2 * width + 1
        while len(root := root[tree[root] != NONE]):
            rank, inner = np.divmod(tree[root], width)
            base = (root >> 1) // width * wide
            left = base + inner
            gone = after[left]
            right = after[gone]
            ids[left], after[left], before[right] = rank, right, left
            live[gone] = False
            first = np.where(inner > 0, before[left], left)
            self.set_leaves(tree, root, width, gone - base, NONE)
            self.set_leaves(tree, root, width, inner, self.leaves(ids, left, right, inner, width))
            turn = np.flatnonzero(inner)
            changed = (first - base)[turn]
            self.set_leaves(tree, root[turn], width, changed,
                            self.leaves(ids, first[turn], left[turn], changed, width))
        ends = np.cumsum(live.reshape(count, wide).sum(1)).tolist()
        merged = ids[live].astype("<u4")
        return [merged[start:end] for start, end in zip([0, *ends], ends)]

    def leaves(self, ids: np.ndarray, left: np.ndarray, right: np.ndarray, inner: np.ndarray, width: int) -> np.ndarray:
        """Values that order pairs by rank and then by place; the end of a piece pairs with nothing."""
        rank = self.rank_pairs(ids[left], ids[right])
        return np.where(rank == NONE, NONE, rank * width + inner)

    @staticmethod
    def set_leaves(tree: np.ndarray, root: np.ndarray, width: int, inner: np.ndarray, values) -> None:
        """Change one leaf in each tree and what lies above it."""
        base, node = root - 1, width + inner
        tree[base + node] = values
        for _ in range(width.bit_length() - 1):
            node = node >> 1
            below = base + 2 * node
            tree[base + node] = np.minimum(tree[below], tree[below + 1])

    def merge_long(self, piece: bytes) -> list[int]:
        """Token ids of one piece of any length."""
        size = len(piece)
        width = 1 << (size - 1).bit_length()
        none = (NONE, 0)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        ranks = self.ranks
        tree = [none] * (2 * width)

        def leaf(left: int) -> tuple[int, int]:
            right = after[left]
            return (ranks.get(piece[left:after[right]], NONE), left) if right < size else none

        tree[width:width + size] = map(leaf, range(size))
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1][0] != NONE:
            left = tree[1][1]
            gone = after[left]
            right = after[left] = after[gone]
            if right < size:
                before[right] = left
            for place, value in ((gone, none), (left, leaf(left)), (before[left], None)):
                if place < 0:
                    continue
                node = width + place
                tree[node] = value or leaf(place)
                while node > 1:
                    node >>= 1
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        ids, place = [], 0
        while place < size:
            ids.append(ranks[piece[place:after[place]]])
            place = after[place]
        return ids

    def learn(self, pieces: Iterable[str]) -> None:
        """Encode pieces and remember their ids as little-endian 32-bit numbers."""
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for text in pieces:
            piece = text.encode()
            whole = self.ranks.get(piece)
            if whole is not None:
                self.known[text] = whole.to_bytes(4, "little")
            elif len(piece) > SHORT:
                self.known[text] = np.array(self.merge_long(piece), "<u4").tobytes()
            else:
                by_width.setdefault(max(8, 1 << (len(piece) - 1).bit_length()), []).append((text, piece))
        for width, found in by_width.items():
            for start in range(0, len(found), 20_000):
                part = found[start:start + 20_000]
                merged = self.merge_short([piece for _, piece in part], width)
                self.known.update((text, ids.tobytes()) for (text, _), ids in zip(part, merged))

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit numbers; null counts as empty."""
        pieces = [self.split(text or "") for text in texts]
        self.learn(set().union(*pieces) - self.known.keys())
        known = self.known
        encoded = [b"".join(map(known.__getitem__, found)) for found in pieces]
        while len(known) > REMEMBERED:
            known.popitem()
        return encoded

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(documents: DataFrame, tokenizer_folder: str) -> DataFrame:
    """Per document: doc_id, its token ids and the digests of ids and decoded bytes.

    Every row's whole text is encoded and decoded again; null counts as an empty
    text, without ids.  Repeated rows stay.
    """
    def start():
        encoder = Encoder.from_folder(tokenizer_folder)

        def encode(texts):
            ids = encoder.encode(texts)
            return ([np.frombuffer(found, "<i4") for found in ids], [len(found) // 4 for found in ids],
                    [hashlib.sha256(found).hexdigest() for found in ids],
                    [hashlib.sha256(encoder.decode(found)).hexdigest() for found in ids])
        return encode

    return add_columns(documents, start, "ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string")
