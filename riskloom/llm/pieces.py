"""SentencePiece encoding and decoding with a weighted transducer.

The transducer reads a normalised text character by character and writes pieces. Its
states are the piece written last; an arc writes a next piece, or the bytes of a
character that no piece covers. In the tropical semiring an arc costs nothing if the
two pieces may stand side by side and infinitely much if merging would have joined them
across their border. A byte-pair model has exactly one encoding for each text,
so the shortest path is the only finite one and equals what merging gives.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import tidy

SPACE = "▁"
NORMAL, CONTROL, BYTE = 1, 3, 6
BPE = 2
CACHED_WORDS = 600_000


@dataclass
class PieceTransducer:
    """``ranks``: the order in which merging makes the pieces, best scores first. ``name`` tells models apart."""

    ids: dict[str, int]
    ranks: dict[str, float]
    surfaces: list[bytes]
    byte_ids: list[int]
    dummy_prefix: bool
    name: str
    longest: int = 0
    halves: dict[str, tuple[str, str]] = field(default_factory=dict)
    words: re.Pattern = None
    fits: dict[tuple[str, str], bool] = field(default_factory=dict)

    @classmethod
    def load(cls, model_file: str) -> PieceTransducer:
        """Compile a byte-pair model file whose normaliser only marks white space."""
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as file:
            content = file.read()
        model.ParseFromString(content)
        rules = model.normalizer_spec
        if (model.trainer_spec.model_type != BPE or not model.trainer_spec.byte_fallback or rules.precompiled_charsmap
                or rules.remove_extra_whitespaces or not rules.escape_whitespaces):
            raise ValueError("only byte-pair models with byte fallback and without a character map are supported")
        kinds = [p.type for p in model.pieces]
        if set(kinds) - {NORMAL, 2, CONTROL, BYTE}:
            raise ValueError("user-defined and unused pieces are not supported")
        ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        ranks = {p.piece: -p.score for p in model.pieces if p.type == NORMAL}
        bytes_first = kinds.index(BYTE)
        surfaces = [bytes([i - bytes_first]) if kind == BYTE else b"" if kind == CONTROL else p.piece.encode()
                    for i, (p, kind) in enumerate(zip(model.pieces, kinds))]
        return cls(ids, ranks, surfaces, list(range(bytes_first, bytes_first + 256)), rules.add_dummy_prefix,
                   sha256(content).hexdigest())._compiled()

    def _compiled(self) -> PieceTransducer:
        """Find the last merge that makes each piece, shorter pieces first."""
        self.longest = max(map(len, self.ids))
        for piece in sorted(self.ids, key=len):
            for cut in range(1, len(piece)):
                left, right = piece[:cut], piece[cut:]
                if left in self.ids and right in self.ids and self._side_by_side(left, right, self.ranks[piece]):
                    self.halves[piece] = left, right
                    break
        # no piece has white space after another character or a line break, so words can be encoded one by one
        free = not any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids)
        self.words = re.compile(f"\n|[ {SPACE}]+[^ {SPACE}\n]*|[^ {SPACE}\n]+" if free else "(?s).+")
        return self

    def _order(self, piece: str) -> int:
        """When merging makes a piece; single characters are there from the start."""
        return self.ranks[piece] if len(piece) > 1 else float("-inf")

    def _side_by_side(self, left: str, right: str, until: float = float("inf")) -> bool:
        """Whether merging leaves a border between two pieces until the merge numbered ``until``.

        Goes back in time: undoes the later merge of the two pieces at the border, and
        sees whether what then met there would have been joined before that merge.
        """
        while True:
            joined = self.ranks.get(left + right)
            if joined is not None and joined < until:
                return False
            made_left, made_right = self._order(left), self._order(right)
            if len(left) == len(right) == 1:
                return True
            if made_left > made_right:
                # of equal merges the one further left comes first, so the left piece wins a tie
                until, left = made_left, self.halves[left][1] if left in self.halves else left[-1]
            else:
                until, right = made_right + 0.5, self.halves[right][0] if right in self.halves else right[0]

    def shortest_path(self, word: str) -> list[int]:
        """Piece ids of the only path of finite weight through a normalised text.

        Follows the longest piece that may come next and steps back where none may. All
        finite paths to a place are the same, so a place that led nowhere is never tried again.
        """
        ids, fits, longest, size = self.ids, self.fits, self.longest, len(word)
        path, dead, at, end = [""], set(), 0, min(size, self.longest)
        while at < size:
            before = path[-1]
            while end > at:
                piece = word[at:end]
                if piece in ids and end not in dead:
                    fit = fits.get((before, piece))
                    if fit or fit is None and self._arc(before, piece):
                        break
                end -= 1
            if end == at and word[at] not in ids and at + 1 not in dead:
                piece, end = word[at], at + 1
            if end > at:
                path.append(piece)
                at, end = end, min(size, end + longest)
            else:
                dead.add(at)
                end = at - 1
                at -= len(path.pop())
        return list(chain.from_iterable([ids[p]] if p in ids else [self.byte_ids[b] for b in p.encode()] for p in path[1:]))

    def _arc(self, before: str, piece: str) -> bool:
        if before not in self.ids:
            return len(piece) == 1 or piece in self.halves
        fit = self.fits.get((before, piece))
        if fit is None:
            if len(self.fits) > CACHED_WORDS:
                self.fits.clear()
            fit = self.fits[before, piece] = (len(piece) == 1 or piece in self.halves) and self._side_by_side(before, piece)
        return fit

    def encode(self, text: str, known: dict[str, bytes]) -> bytes:
        """Piece ids of a text, four bytes each; ``known`` keeps the paths of words met before."""
        if not text:
            return b""
        return b"".join(map(known.__getitem__, self.words.findall((" " if self.dummy_prefix else "") + text)))

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.surfaces.__getitem__, ids)).decode("utf-8", "replace").replace(SPACE, " ")
        return text[1:] if self.dummy_prefix and text[:1] == " " else text


class _Paths(dict):
    """Paths of words, found when first asked for.

    A worker process holds very many, so words stay as the text has them, most with one byte a
    character, and paths are plain bytes.
    """

    def __init__(self, transducer: PieceTransducer):
        super().__init__()
        self.find = transducer.shortest_path

    def __missing__(self, word: str) -> bytes:
        path = array("i", self.find(word.replace(" ", SPACE))).tobytes()
        if len(self) < CACHED_WORDS and len(word) < 64:
            self[word] = path
        return path


@cache
def _paths_of(name: str) -> dict[str, _Paths]:
    """Holder of a model's word paths, which a worker process keeps from task to task."""
    return {}


def encode_documents(docs: DataFrame, transducer: PieceTransducer) -> DataFrame:
    """Encode whole texts and decode them again.

    One row per row of ``docs``: doc_id, token_ids, n_tokens, and round_trip, whether
    decoding gives the text back (it doesn't where a text holds the white space mark
    itself). Null texts count as empty, which have no pieces. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _paths_of(transducer.name).setdefault("words", _Paths(transducer))
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                flat, ends, same = array("i"), [0], []
                for text in part.column(1).to_pylist():
                    flat.frombytes(transducer.encode(text or "", known))
                    same.append(transducer.decode(flat[ends[-1]:]) == (text or ""))
                    ends.append(len(flat))
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(flat, np.int32)))
                sizes = pa.array(np.diff(ends), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), ids, sizes, pa.array(same)],
                                                 ["doc_id", "token_ids", "n_tokens", "round_trip"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tidy(run), "doc_id long, token_ids array<int>, n_tokens long, round_trip boolean")
