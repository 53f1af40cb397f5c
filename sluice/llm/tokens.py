"""Token ids of whole texts, encoding every distinct piece of text about once per worker.

Texts are cut at white space where no token can reach across. Each distinct piece
is encoded once and its ids kept as little-endian unsigned 32-bit integers, so
the ids of a text are one join of byte strings.
"""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from collections.abc import Callable

CACHED_PIECES = 700_000
LONGEST_CACHED = 64
PUNCTUATION = string.punctuation

_BEFORE_WORD = re.compile(r"(?=[ \n]\S)")
_BLANK_RUN = re.compile(r"\s\s")


def cut_before_words(text: str) -> list[str]:
    """Pieces that join to the text, each but the first opening with the one space
    or line feed before its first word.

    Byte-level split patterns always start a new match there: a run of white
    space gives up its last character to what follows.
    """
    if "\0" in text or _BLANK_RUN.search(text):
        return _BEFORE_WORD.split(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")  # the same, faster


def cut_at_blanks(text: str) -> list[str]:
    """Pieces between spaces and line feeds, for vocabularies that drop white space and case."""
    if _is_latin(text):
        text = text.lower()
    return text.replace("\n", " ").split(" ")


def _is_latin(text: str) -> bool:
    """Whether lower-casing and composing leave single letters single (true of all of Latin-1)."""
    if text.isascii():
        return True
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class PieceEncoder:
    """Id bytes of whole texts: cut(text) gives the pieces, encode(piece) the ids of a new one.

    The store of known pieces is emptied when it holds most of them, and long
    pieces are not stored, so memory stays bounded whatever the vocabulary.
    """

    def __init__(self, cut: Callable[[str], list[str]], encode: Callable[[str], bytes], most: int = CACHED_PIECES):
        self.cut, self.encode, self.most = cut, encode, most
        self.known: dict[str, bytes] = {}

    def piece(self, piece: str) -> bytes:
        ids = self.known.get(piece)
        if ids is None:
            ids = self.encode(piece)
            if len(piece) <= LONGEST_CACHED:
                if len(self.known) >= self.most:
                    self.known.clear()
                self.known[piece] = ids
        return ids

    def __call__(self, text: str) -> bytes:
        pieces = self.cut(text)
        found = list(map(self.known.get, pieces))
        if None in found:
            found = [self.piece(p) if ids is None else ids for p, ids in zip(pieces, found)]
        return b"".join(found)


_ENCODERS: dict[tuple, PieceEncoder] = {}


def shared_encoder(key: tuple, make: Callable[[], PieceEncoder]) -> PieceEncoder:
    """The worker's encoder for a vocabulary, kept between the tasks that a worker runs."""
    if key not in _ENCODERS:
        _ENCODERS[key] = make()
    return _ENCODERS[key]


def read_vocabulary(folder: str | None, name: str) -> bytes:
    """A vocabulary file as bytes; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _byte_of_character() -> dict[str, int]:
    """The bytes behind the printable characters that byte-level vocabularies spell tokens with."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


_WORD_END = "</w>"


def vocabulary_encoder(vocabulary: bytes, most: int = CACHED_PIECES) -> PieceEncoder:
    """An encoder for a BPE vocabulary in the tokenizers library's JSON format.

    The library encodes every new piece, except plain Latin words, which are the
    bulk: one word is one run of merges, and tiktoken's merge loop over the same
    table gives the same ids several times faster. A word-end mark takes part in
    it as a byte that no text holds.
    """
    return shared_encoder((hash(vocabulary),), lambda: _vocabulary_encoder(vocabulary, most))


def _vocabulary_encoder(vocabulary: bytes, most: int) -> PieceEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import tiktoken
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(vocabulary.decode())
    whole.encode_special_tokens = True
    spec = json.loads(vocabulary)
    ends_words = spec["model"]["end_of_word_suffix"] == _WORD_END
    special = {token["content"] for token in spec["added_tokens"]}
    byte = _byte_of_character()
    ranks = {}
    for token, rank in spec["model"]["vocab"].items():
        if token not in special:
            end = ends_words and token.endswith(_WORD_END)
            ranks[bytes(byte[c] for c in token[: -len(_WORD_END) if end else None]) + b"\xff" * end] = rank
    if ends_words:
        ranks[b"\xff"] = len(ranks)
    merge = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks,
                              special_tokens={})._core_bpe.encode_single_piece

    def encode(piece: str) -> bytes:
        word = piece.rstrip(PUNCTUATION)
        letters = word if ends_words else word[word[:1] == " ":]
        # A run of letters, or of digits where they stay together, is one match of the split pattern.
        if (letters.isalpha() and _is_latin(letters) and (letters.islower() or not ends_words)
                or letters.isdigit() and letters.isascii() and not ends_words):
            if len(word) < len(piece):
                return encoder.piece(word) + encoder.piece(piece[len(word):])
            return array("I", merge(letters.encode() + b"\xff" if ends_words else word.encode())).tobytes()
        return array("I", whole.encode(piece, add_special_tokens=False).ids).tobytes()

    encoder = PieceEncoder(cut_at_blanks if ends_words else cut_before_words, encode, most)
    return encoder
