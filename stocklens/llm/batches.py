"""Arrow batches in pieces: a batch counts rows, but its memory depends on how long the texts are."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

CHARS_TOGETHER = 1 << 20


def in_pieces(texts: Iterable[str | None], most_chars: int = CHARS_TOGETHER) -> Iterator[list[str]]:
    """The texts in order, in lists of at most ``most_chars`` characters, or of one longer text.

    A null text becomes an empty one.
    """
    piece, size = [], 0
    for text in texts:
        text = text or ""
        if piece and size + len(text) > most_chars:
            yield piece
            piece, size = [], 0
        piece.append(text)
        size += len(text)
    if piece:
        yield piece
