"""SentencePiece encoding and decoding of whole texts with a merge-type (BPE) vocabulary.

A text becomes symbols, one per character. An agenda holds every adjacent pair of symbols that a
vocabulary piece spells; the pair with the highest score is merged first (the leftmost one among
equals), and each merge puts the two new neighbouring pairs on the agenda. Characters outside the
vocabulary become byte pieces.

No piece of such a vocabulary has a space after another character, so no merge crosses the start of
a word. Each distinct word of an Arrow batch is therefore merged once, the words of similar length
together as rows of a matrix. The ``sentencepiece`` library then encodes the same words again, and
any difference is an error.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.llm.batches import in_pieces

SPACE = "▁"
NO_PAIR = np.iinfo(np.int64).max
ROW_WIDTHS = (8, 16, 32)  # words of up to so many characters are merged as rows of one matrix
ROWS_TOGETHER = 4096
CACHED_WORDS = 400_000
CHECKED_TOGETHER = 1_000
TEXTS_TOGETHER = 256


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class WordTable:
    """Ids of distinct words in one array, from which the ids of texts are gathered."""

    def __init__(self, ids: list[bytes]):
        self.flat = np.frombuffer(b"".join(ids), "<u4")
        self.lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        self.starts = np.cumsum(self.lengths) - self.lengths

    def texts(self, codes: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """Ids of the texts whose words are ``codes[bounds[i]:bounds[i + 1]]``."""
        lengths = self.lengths[codes]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = np.repeat(self.starts[codes] - ends[:-1], lengths) + np.arange(ends[-1])
        joined, cuts = self.flat[at], ends[bounds].tolist()
        return [joined[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]


class MergeEncoder:
    """Encodes and decodes texts with one vocabulary; a worker keeps one for all its tasks."""

    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = library.get_piece_size()
        pieces = [library.id_to_piece(i) for i in range(self.size)]
        special = [library.is_control(i) or library.is_unknown(i) or library.is_byte(i) for i in range(self.size)]
        self.piece_id = {p: i for i, p in enumerate(pieces) if not special[i]}
        self.byte_id = {int(p[3:5], 16): i for i, p in enumerate(pieces) if library.is_byte(i)}
        self.words_apart = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.piece_id)
        in_long_pieces = set("".join(p for p in self.piece_id if len(p) > 1))
        self.separator = next(c for c in "\n\x1e\x1f" if c not in in_long_pieces)

        scores = np.array([library.get_score(i) for i in range(self.size)])
        rank = np.unique(-scores, return_inverse=True)[1]
        self.symbol_of = np.arange(0x110000, dtype=np.int32) + self.size  # outside the vocabulary
        for piece, i in self.piece_id.items():
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = i
        pairs = {}
        for piece, i in self.piece_id.items():
            for k in range(1, len(piece)):
                left, right = self._symbol(piece[:k]), self._symbol(piece[k:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = i
        self.pairs = np.array(sorted(pairs), np.int64)
        merged = np.array([pairs[k] for k in self.pairs.tolist()], np.int64)
        self.entries = rank[merged] * self.size + merged
        self.entry_of = dict(zip(self.pairs.tolist(), self.entries.tolist()))
        self.known: dict[str, bytes] = {}

    def _symbol(self, text: str) -> int | None:
        return int(self.symbol_of[ord(text)]) if len(text) == 1 else self.piece_id.get(text)

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Agenda entries (rank * size + id) of the pieces that pairs of symbols spell, or NO_PAIR."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[at] == keys) & (right >= 0), self.entries[at], NO_PAIR)

    def _ids(self, symbols: list[int]) -> bytes:
        """Ids of merged symbols: characters outside the vocabulary become their UTF-8 byte pieces."""
        ids = []
        for s in symbols:
            if s < self.size:
                ids.append(s)
            elif self.byte_id:
                ids.extend(self.byte_id[b] for b in chr(s - self.size).encode())
            else:
                ids.append(self.library.unk_id())
        return _packed(ids)

    def merge_rows(self, words: list[str], width: int) -> list[bytes]:
        """Merges many short words at once: each row pops the best pair of its own agenda."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = np.full((len(words), width + 1), -1, np.int32)
        symbols[np.arange(width + 1) < lengths[:, None]] = self.symbol_of[_code_points("".join(words))]
        agenda = np.full(symbols.shape, NO_PAIR)
        agenda[:, :-1] = self._look_up(symbols[:, :-1], symbols[:, 1:])
        done = np.empty_like(symbols)
        rows, columns = np.arange(len(words)), np.arange(width + 1)
        while len(rows):
            every = np.arange(len(rows))
            best = agenda.argmin(axis=1)
            entry = agenda[every, best]
            more = entry != NO_PAIR
            if not more.all():
                done[rows[~more]] = symbols[~more]
                rows, symbols, agenda, best, entry = (x[more] for x in (rows, symbols, agenda, best, entry))
                every = np.arange(len(rows))
            closed_up = np.minimum(columns + (columns > best[:, None]), width) + every[:, None] * (width + 1)
            symbols, agenda = symbols.ravel()[closed_up], agenda.ravel()[closed_up]
            symbols[every, best] = entry % self.size
            agenda[every, best] = self._look_up(symbols[every, best], symbols[every, best + 1])
            later = np.flatnonzero(best)
            at = best[later]
            agenda[later, at - 1] = self._look_up(symbols[later, at - 1], symbols[later, at])
        filled = done >= 0
        ends = (np.cumsum(filled.sum(axis=1)) * 4).tolist()
        joined = done[filled].tobytes()
        ids = [joined[a:b] for a, b in zip([0, *ends], ends)]
        for i in np.flatnonzero((done >= self.size).any(axis=1)).tolist():
            ids[i] = self._ids(done[i][filled[i]].tolist())
        return ids

    def merge_long(self, word: str) -> bytes:
        """Merges one long word with a heap as its agenda, in n log n steps."""
        symbols = self.symbol_of[_code_points(word)]
        entries = self._look_up(symbols[:-1], symbols[1:])
        symbols = symbols.tolist()
        agenda = [(entries[i], i, symbols[i], symbols[i + 1]) for i in np.flatnonzero(entries != NO_PAIR).tolist()]
        heapq.heapify(agenda)
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))

        def add(i: int, j: int) -> None:
            entry = self.entry_of.get(symbols[i] << 32 | symbols[j])
            if entry is not None:
                heapq.heappush(agenda, (entry, i, symbols[i], symbols[j]))

        while agenda:
            entry, i, left, right = heapq.heappop(agenda)
            j = after[i]
            if symbols[i] != left or j >= len(symbols) or symbols[j] != right:
                continue  # one of the two has been merged with another neighbour
            symbols[i], symbols[j] = int(entry % self.size), -1
            after[i] = after[j]
            if after[i] < len(symbols):
                before[after[i]] = i
                add(i, after[i])
            if before[i] >= 0:
                add(before[i], i)
        return self._ids([s for s in symbols if s >= 0])

    def merge(self, words: list[str]) -> list[bytes]:
        """Little-endian ids of each word, checked against the library."""
        ids: list[bytes] = [b""] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        least = 0
        for width in ROW_WIDTHS:
            at = np.flatnonzero((lengths > least) & (lengths <= width)).tolist()
            for start in range(0, len(at), ROWS_TOGETHER):
                rows = at[start : start + ROWS_TOGETHER]
                for i, found in zip(rows, self.merge_rows([words[i] for i in rows], width)):
                    ids[i] = found
            least = width
        for i in np.flatnonzero(lengths > least).tolist():
            ids[i] = self.merge_long(words[i])
        self.check(words, ids)
        return ids

    def check(self, words: list[str], ids: list[bytes]) -> None:
        """Raises ValueError if the library encodes any of the words differently."""
        lead = _packed(self.library.encode(self.separator))
        apart = self._ids([self._symbol(self.separator)])
        starts = range(0, len(words), CHECKED_TOGETHER)
        texts = [self.separator + self.separator.join(words[i : i + CHECKED_TOGETHER]) for i in starts]
        for i, theirs in zip(starts, self.library.encode(texts, num_threads=1)):
            if _packed(theirs) != lead + apart.join(ids[i : i + CHECKED_TOGETHER]):
                raise ValueError(f"the library encodes some of {words[i : i + CHECKED_TOGETHER][:3]}... differently")

    def words(self, text: str) -> list[str]:
        """The text with its leading space, cut before every run of spaces where merges cannot cross it."""
        text = SPACE + text.replace(" ", SPACE)
        return re.findall(f"{SPACE}+[^{SPACE}]*", text) if self.words_apart else [text]

    def ids_of(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words: known ones from the cache, the others merged now."""
        found = list(map(self.known.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        merged = self.merge([words[i] for i in new])
        for i, ids in zip(new, merged):
            found[i] = ids
        room = CACHED_WORDS - len(self.known)
        self.known.update((words[i], ids) for i, ids in zip(new[:room], merged))
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text, without begin and end ids."""
        plain = [
            i
            for i, t in enumerate(texts)
            if self.words_apart and not (SPACE in t or "  " in t or t[:1] in ("", " "))
        ]
        encoded = [b""] * len(texts)
        for i in set(range(len(texts))).difference(plain):
            words = self.words(texts[i]) if texts[i] else []
            distinct = list(dict.fromkeys(words))
            ids = dict(zip(distinct, self.ids_of(distinct)))
            encoded[i] = b"".join(map(ids.__getitem__, words))
        cut = pc.split_pattern(pa.array([texts[i] for i in plain], pa.string()), " ")
        words = cut.flatten().dictionary_encode()
        table = WordTable(self.ids_of([SPACE + w for w in words.dictionary.to_pylist()]))
        codes, ends = words.indices.to_numpy(), cut.offsets.to_numpy()
        for start in range(0, len(plain), TEXTS_TOGETHER):
            bounds = ends[start : start + TEXTS_TOGETHER + 1]
            found = table.texts(codes[bounds[0] : bounds[-1]], bounds - bounds[0])
            for i, ids in zip(plain[start : start + TEXTS_TOGETHER], found):
                encoded[i] = ids
        return encoded

    def decode(self, ids: list[bytes]) -> list[str]:
        """Texts of encoded ids, by the library's own decoder."""
        return [self.library.decode(np.frombuffer(x, "<u4").tolist()) for x in ids]


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> MergeEncoder:
    return MergeEncoder(model)


def encoded_in_pieces(encoder: MergeEncoder, batches: Iterator[pd.Series], decode: bool) -> Iterator[pd.DataFrame]:
    """Ids and decoded texts in order. A batch comes back in pieces, so only one piece's results are in memory."""
    begin, end = (_packed([i]) for i in (encoder.library.bos_id(), encoder.library.eos_id()))
    for texts in batches:
        for piece in in_pieces(texts):
            ids = [begin + x + end for x in encoder.encode(piece)]
            decoded = encoder.decode(ids) if decode else [None] * len(ids)
            yield pd.DataFrame({"ids": ids, "decoded": decoded}, dtype=object)


def encode_texts(docs: DataFrame, model_file: str, text: str = "text", out: str = "pieces", decode: bool = True) -> DataFrame:
    """Adds the struct column ``out``: ``ids``, and ``decoded`` with the text decoded from them.

    ``ids`` holds the begin id, the ids of the whole text and the end id as little-endian unsigned
    32-bit integers. A null text counts as empty and has the begin and end ids only. All other
    columns stay as they are; a column that is already named ``out`` is replaced. ``model_file`` is
    read on the driver and sent to each executor once; ``decode=False`` leaves ``decoded`` null.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("ids binary, decoded string")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        return encoded_in_pieces(_encoder(model.value), batches, decode)

    return docs.withColumn(out, encoded(F.col(text)))


def encoding_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document: number of ids, and SHA-256 of its ids and of the text decoded from them."""
    encoded = encode_texts(docs.select("doc_id", "text"), model_file)
    return encoded.select(
        "doc_id",
        (F.octet_length("pieces.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("pieces.ids", 256).alias("ids_sha256"),
        F.sha2("pieces.decoded", 256).alias("decoded_sha256"),
    )
