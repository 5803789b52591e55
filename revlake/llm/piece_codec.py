"""SentencePiece encoding and decoding by backtracking over longest matches.

Merging the best-scored neighbours of a text again and again ends in the one
sequence of pieces in which every two neighbours, merged again on their own, come
out as they are.  So a text can be read from left to right: an Aho-Corasick
automaton gives the longest piece at each place, shorter ones are tried while a
piece does not get on with the one before it, and places where nothing fits are
marked in a bitfield and never tried again.
"""

from __future__ import annotations

import codecs
import hashlib
import os
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from revlake.llm.rows import add_columns

MODEL_FILE = "piece_bpe_32k.model"
#: Stands for a space inside pieces.
SPACE = "▁"
#: Words and judged neighbours that a task remembers.
REMEMBERED = 200_000

codecs.register_error("one-by-one", lambda error: ("�", error.start + 1))


class Codec:
    """Encodes and decodes with the pieces and scores of a merge model with byte fallback."""

    def __init__(self, model: SentencePieceProcessor):
        ids = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(number) for number in ids]
        plain = [number for number in ids if not (model.is_control(number) or model.is_unknown(number) or model.is_byte(number))]
        self.ids = {self.pieces[number]: number for number in plain}
        self.scores = {self.pieces[number]: model.get_score(number) for number in plain}
        self.byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.meanings = [b""] * len(self.pieces)
        self.meanings[model.unk_id()] = " ⁇ ".encode()
        for piece, number in self.ids.items():
            self.meanings[number] = piece.replace(SPACE, " ").encode()
        for byte, number in enumerate(self.byte_ids):
            self.meanings[number] = bytes([byte])
        self.sizes = [*map(len, self.pieces)]
        self.automaton = ahocorasick.Automaton()
        for piece, number in self.ids.items():
            self.automaton.add_word(piece, number)
        self.automaton.make_automaton()
        self.shorter = {number: self.prefix_of(piece) for piece, number in self.ids.items()}
        signs = set().union(*self.ids)
        joining = set().union(*(piece for piece in self.ids if len(piece) > 1))
        apart = "".join(re.escape(chr(code)) for code in range(128) if chr(code) not in joining)
        inner = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        #: Texts fall into parts that no piece joins: before a space, and around signs that stand in no longer piece.
        self.parts = re.compile("(?s).+" if inner else f"{SPACE}+[^{SPACE}{apart}]*|[^{SPACE}{apart}]+|[{apart}]").findall
        self.strange = re.compile(f"([^{''.join(map(re.escape, sorted(signs)))}])").split
        self.known: dict[str, bytes] = {}
        self.fitting: dict[int, bool] = {}

    @classmethod
    @lru_cache(maxsize=1)
    def from_folder(cls, folder: str) -> Codec:
        """The model of a tokenizer folder, loaded once by each worker."""
        return cls(SentencePieceProcessor(model_file=os.path.join(folder, MODEL_FILE)))

    def prefix_of(self, piece: str) -> int | None:
        """The longest piece that ``piece`` starts with, itself excluded."""
        return next((self.ids[piece[:end]] for end in range(len(piece) - 1, 0, -1) if piece[:end] in self.ids), None)

    def merge(self, text: str) -> list[str]:
        """``text`` merged from single signs: the best-scored neighbours first, leftmost among equals."""
        found = [*text]
        while True:
            joined = [(-self.scores[left + right], place) for place, (left, right) in enumerate(pairwise(found))
                      if left + right in self.scores]
            if not joined:
                return found
            place = min(joined)[1]
            found[place:place + 2] = [found[place] + found[place + 1]]

    def fits(self, key: int) -> bool:
        """Whether two pieces stay as they are when merged again; ``key`` is (before + 1) * pieces + piece, before -1 at the start."""
        before, piece = divmod(key, len(self.pieces))
        pair = [*self.pieces[before - 1:before], self.pieces[piece]] if before else [self.pieces[piece]]
        self.fitting[key] = self.merge("".join(pair)) == pair
        return self.fitting[key]

    def backtrack(self, text: str) -> list[int]:
        """Ids of a text of which every sign is a piece."""
        sizes, size, count, fitting = self.sizes, len(text), len(self.pieces), self.fitting
        longest = [0] * size
        for end, piece in self.automaton.iter(text):
            longest[end + 1 - sizes[piece]] = piece
        failed, failures = bytearray(size // 8 + 1), False
        found: list[int] = []
        start, piece = 0, longest[0] if size else None
        while start < size:
            before = (found[-1] + 1) * count if found else 0
            while piece is not None:
                end = start + sizes[piece]
                if not (failures and failed[end >> 3] >> (end & 7) & 1):
                    fits = fitting.get(before + piece)
                    if self.fits(before + piece) if fits is None else fits:
                        break
                piece = self.shorter[piece]
            if piece is None:
                failed[start >> 3] |= 1 << (start & 7)
                failures = True
                piece = found.pop()
                start -= sizes[piece]
            else:
                found.append(piece)
                start, piece = end, longest[end] if end < size else None
        return found

    def encode_part(self, text: str) -> bytes:
        """Ids of one part; signs that are no piece become their bytes."""
        found = array("i")
        for place, run in enumerate(self.strange(text)):
            found.extend([self.byte_ids[byte] for byte in run.encode()] if place % 2 else self.backtrack(run))
        return found.tobytes()

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Each text's ids; null counts as empty, and an empty text has none."""
        split = [self.parts(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        known = self.known
        for part in set().union(*split):
            if part not in known:
                known[part] = self.encode_part(part)
        encoded = [np.frombuffer(b"".join(map(known.__getitem__, parts)), "i") for parts in split]
        for memory in (known, self.fitting):
            while len(memory) > REMEMBERED:
                memory.popitem()
        return encoded

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for, without the space put before it; broken characters become U+FFFD byte by byte."""
        text = b"".join(map(self.meanings.__getitem__, ids)).decode(errors="one-by-one")
        return text[1:] if ids and self.pieces[ids[0]].startswith(SPACE) else text


def encode_documents(documents: DataFrame, tokenizer_folder: str) -> DataFrame:
    """Per document: doc_id, its token ids, and the digests of the ids and of the text they decode to.

    Every row's whole text is encoded and decoded again, of any length; null counts
    as an empty text, without ids.  Repeated rows stay, an empty table gives none,
    and other columns are not read.
    """
    def start():
        codec = Codec.from_folder(tokenizer_folder)
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()

        def encode(texts):
            ids = codec.encode(texts)
            lists = [found.tolist() for found in ids]
            return (ids, [*map(len, ids)], [digest(",".join(map(str, found))) for found in lists],
                    [digest(codec.decode(found)) for found in lists])
        return encode

    return add_columns(documents, start, "ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string")
