"""SentencePiece BPE: exact encoding by backtracking, and decoding.

A merge-type tokenizer repeatedly joins the best-scored neighbouring pieces. The result can be
found without replaying all merges of a text: a row of pieces is the encoding exactly when every
two neighbours, merged afresh on their own, come out as the same two pieces. The encoder therefore
walks a text taking the longest piece that starts at each place (found by Aho-Corasick), accepts it
if it is compatible with the piece before it, else tries the next shorter one, and steps back where
nothing fits. Places that led nowhere are kept in a bitfield and never entered twice.

No piece continues past the start of a new word, so texts are encoded word by word and frequent
words are remembered.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from promptlens.llm.tables import small_batches

SPACE = "\u2581"  # how the vocabulary writes a space
LETTERS = "A-Za-z\u00c0-\u017f"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# The same, with what follows a word's first letters apart: "word" and "," instead of "word,".
STEM = re.compile(f"{SPACE}*[{LETTERS}]+|{SPACE}*[^{SPACE}{LETTERS}][^{SPACE}]*|{SPACE}+")


class PieceBpe:
    """A BPE vocabulary with byte fallback, identity normalisation and a leading space.

    ``remember`` bounds how many words (and compatible pairs) keep their result in memory.
    """

    def __init__(self, model: bytes, remember: int = 500_000):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.vocab_size())
        self.names = [library.id_to_piece(i) for i in ids]
        self.bytes = {i: bytes([int(self.names[i][3:-1], 16)]) for i in ids if library.is_byte(i)}
        self.byte_ids = {b[0]: i for i, b in self.bytes.items()}
        special = {i for i in ids if library.is_control(i) or library.is_unknown(i) or library.is_unused(i)}
        self.silent = {i for i in special if library.is_control(i)}
        self.ids = {self.names[i]: i for i in ids if i not in special and i not in self.bytes}
        self.scores = {piece: library.get_score(i) for piece, i in self.ids.items()}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids):
            raise ValueError("a piece of this vocabulary spans two words")
        mixed = re.compile(f"[{LETTERS}][^{LETTERS}]")
        self.parts = WORD if any(mixed.search(piece) for piece in self.ids) else STEM
        self.finder = ahocorasick.Automaton()
        known = {*self.ids, *(c for piece in self.ids for c in piece)}
        self.shorter = {}  # the longest other piece that a piece begins with
        for piece in known:
            if head := next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in known), None):
                self.shorter[piece] = head
            self.finder.add_word(piece, (len(piece) - 1, piece))
        self.finder.make_automaton()
        self.remember = remember
        self.known: dict[str, tuple[int, ...]] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """Pieces of ``text`` by plain merging: best score first, leftmost among equals."""
        if len(text) <= 24:
            return self._merge_short(list(text))
        parts = list(text)
        after, before = [*range(1, len(parts)), -1], list(range(-1, len(parts) - 1))
        waiting: list[tuple[float, int, int, str]] = []

        def offer(left: int) -> None:
            right = after[left] if left >= 0 else -1
            if right >= 0 and (joined := parts[left] + parts[right]) in self.scores:
                heapq.heappush(waiting, (-self.scores[joined], left, right, joined))

        for i in range(len(parts) - 1):
            offer(i)
        while waiting:
            _, left, right, joined = heapq.heappop(waiting)
            if after[left] != right or parts[left] + parts[right] != joined or not parts[left]:
                continue
            parts[left], parts[right], after[left] = joined, "", after[right]
            if after[right] >= 0:
                before[after[right]] = left
            after[right] = -1
            offer(left)
            offer(before[left])
        return [p for p in parts if p]

    def _merge_short(self, parts: list[str]) -> list[str]:
        """The same for a few characters, where a scan is quicker than a queue."""
        score = self.scores.get
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                own = score(parts[i] + parts[i + 1])
                if own is not None and (best is None or own > best):
                    best, at = own, i
            if at < 0:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def compatible(self, left: str, right: str) -> bool:
        """Whether the two pieces stay as they are when their joined text is merged afresh."""
        fits = self.merge(left + right) == [left, right]
        if len(self.pairs) < self.remember:
            self.pairs[left, right] = fits
        return fits

    def split(self, text: str) -> list[str]:
        """Pieces of one word by backtracking; characters outside the vocabulary stand alone."""
        if text.startswith(SPACE * 2):
            return self.merge(text)  # runs of spaces have equal scores, where order of merging decides
        longest = list(text)
        for end, (before, piece) in self.finder.iter(text):
            longest[end - before] = piece  # ends come in ascending order, so the longest stays
        pairs, shorter = self.pairs, self.shorter
        found: list[str] = []
        failed = 0  # bit p: no encoding has a piece starting at p
        place, piece, last = 0, longest[0], ""
        while True:
            end = place + len(piece)
            if not failed >> end & 1:
                fits = not last or pairs.get((last, piece))
                if fits is None:
                    fits = self.compatible(last, piece)
                if fits:
                    found.append(piece)
                    if end == len(text):
                        return found
                    place, piece, last = end, longest[end], piece
                    continue
            piece = shorter.get(piece)
            if piece is None:
                failed |= 1 << place
                piece = found.pop()
                last = found[-1] if found else ""
                place -= len(piece)

    def encode_word(self, word: str) -> list[int]:
        ids: list[int] = []
        for piece in self.split(word):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids += [self.byte_ids[b] for b in piece.encode()]
        return ids

    def encode(self, text: str | None) -> list[int]:
        """Ids of a text, without begin or end ids. Null and empty texts have none."""
        if not text:
            return []
        out: list[int] = []
        known = self.known
        for word in self.parts.findall(SPACE + text.replace(" ", SPACE)):
            ids = known.get(word)
            if ids is None:
                ids = self.encode_word(word)
                if len(known) < self.remember and len(word) <= 40:
                    known[word] = tuple(ids)
            out += ids
        return out

    def decode(self, ids: list[int] | None) -> str:
        """The text of a list of ids; bytes that are no valid UTF-8 become replacement characters."""
        if not ids:
            return ""
        if not self.silent.isdisjoint(ids):
            ids = [i for i in ids if i not in self.silent]
        if self.bytes.keys().isdisjoint(ids):
            text = "".join(map(self.names.__getitem__, ids))
        else:
            text = b"".join([self.bytes[i] if i in self.bytes else self.names[i].encode() for i in ids]).decode(
                errors="replace")
        return text.replace(SPACE, " ").removeprefix(" ")


_LOADED: dict[bytes, PieceBpe] = {}


def _loaded(model: bytes) -> PieceBpe:
    """One vocabulary per Python worker, kept from task to task."""
    if model not in _LOADED:
        _LOADED.clear()
        _LOADED[model] = PieceBpe(model)
    return _LOADED[model]


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, ids) with the token ids of every text.

    One row per input row, repeated and null keys included; null and empty texts have no ids.
    Other columns are left out. There is no shuffle: a text is encoded where it is read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a vocabulary file, under a megabyte

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _loaded(shared.value)
        for batch in batches:
            ids = pa.array([coder.encode(t) for t in batch.column(1).to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["key", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return (small_batches(docs).select(docs[key].alias("key"), docs[text].alias("text"))
            .mapInArrow(run, f"key {kind}, ids array<int>").withColumnRenamed("key", key))


def decode_ids(tokens: DataFrame, model: bytes, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """(key, ids, text) with the text that every list of ids stands for. Null lists give empty texts."""
    shared = tokens.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _loaded(shared.value)
        for batch in batches:
            texts = pa.array([coder.decode(i) for i in batch.column(1).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["key", "ids", "text"])

    kind = tokens.schema[key].dataType.simpleString()
    return (small_batches(tokens).select(tokens[key].alias("key"), tokens[ids].alias("ids"))
            .mapInArrow(run, f"key {kind}, ids array<int>, text string").withColumnRenamed("key", key))
