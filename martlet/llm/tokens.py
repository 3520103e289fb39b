"""Fast exact encoding of texts with a `tokenizers` definition.

Natural text repeats its words, so each word is encoded once and remembered.
That is exact because the supported tokenizers never merge across a single
space between two non-space characters.
"""

from __future__ import annotations

import os
import re

import numpy as np

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"

_DOUBLE_SPACE = re.compile(r"\s\s|\x00")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_START = "\x00"


def read_definition(tokenizer_file: str) -> str:
    """The tokenizer's JSON text; a few MB, so it can travel to every task."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()


def default_tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies spell bytes: printable ones as themselves,
    the other ones as the letters from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Index(dict):
    """Numbers words in the order of their first use and lists the new ones."""

    def __init__(self):
        self.fresh: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.fresh.append(word)
        return number


class WordEncoder:
    """Encodes batches of texts; ids equal ``Tokenizer.encode(text, add_special_tokens=False)``.

    ``keeps_spaces`` says that the vocabulary spells the space before a word as
    part of the word (byte-level BPE); otherwise white space is dropped.
    A text that spells a special token gets its id, as the plain call gives it, unless
    ``specials_as_text``; texts from outside can else forge the end of a document.  The memory
    of words is emptied after ``capacity`` of them, which bounds it.
    """

    _by_definition: dict[int, WordEncoder] = {}

    def __init__(self, definition: str, keeps_spaces: bool, capacity: int = 1_000_000,
                 specials_as_text: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = specials_as_text
        self.model = self.tokenizer.model
        self.keeps_spaces, self.capacity = keeps_spaces, capacity
        self.letters = _byte_letters()
        self._forget()

    @classmethod
    def shared(cls, definition: str, keeps_spaces: bool, capacity: int = 1_000_000,
               specials_as_text: bool = False) -> WordEncoder:
        """One encoder per Python worker, so that tasks share what it remembers."""
        key = hash((definition, keeps_spaces, capacity, specials_as_text))
        if key not in cls._by_definition:
            cls._by_definition[key] = cls(definition, keeps_spaces, capacity, specials_as_text)
        return cls._by_definition[key]

    def _forget(self) -> None:
        self.index = _Index()
        self.ids = np.empty(0, np.uint32)
        self.first = np.empty(0, np.int64)
        self.count = np.empty(0, np.int64)

    def _pieces(self, text: str) -> list[str]:
        """Cut where the tokenizer always cuts.  A piece stands for a space and
        itself, or for the text after the start mark alone."""
        if not self.keeps_spaces:
            return text.replace("\n", " ").split(" ")
        if not _DOUBLE_SPACE.search(text):
            return (_START + text.replace("\n", f" {_START}\n {_START}")).split(" ")
        if _START in text:
            return [_START + text]
        return (_START + _SINGLE_SPACE.sub(f" {_START} ", text)).split(f" {_START} ")

    def _spelled(self, piece: str) -> str:
        if not self.keeps_spaces:
            return piece
        return piece[1:] if piece.startswith(_START) else " " + piece

    def _word_ids(self, word: str) -> list[int]:
        if not self.keeps_spaces:
            word = word.lower()
        word = word.encode().decode("latin-1").translate(self.letters)
        return [t.id for t in self.model.tokenize(word)]

    def _learn(self) -> None:
        """Encode the new pieces.  A word of Latin-1 letters, with a full stop or
        comma after it or not, needs no normalising or splitting, so the model
        takes it directly; the tokenizer takes everything else."""
        found: list = []
        others: list[tuple[int, str]] = []
        for piece in self.index.fresh:
            text = self._spelled(piece)
            core = text.lstrip(" ") if self.keeps_spaces else text
            mark = core[-1:] if core[-1:] in (".", ",") else ""
            letters = core[:-1] if mark else core
            if letters.isalpha() and max(letters) < "Ā":
                word = text[:-1] if mark else text
                found.append(self._word_ids(word) + (self._word_ids(mark) if mark else []))
            else:
                others.append((len(found), text))
                found.append(None)
        for (at, _), e in zip(others, self.tokenizer.encode_batch_fast(
                [text for _, text in others], add_special_tokens=False)):
            found[at] = e.ids
        counts = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(counts.sum()))
        self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(counts) - counts])
        self.count = np.concatenate([self.count, counts])
        self.ids = np.concatenate([self.ids, flat])
        self.index.fresh = []

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and how many each text has.  None has none."""
        if len(self.index) > self.capacity:
            self._forget()
        words, sizes = [], np.zeros(len(texts), np.int64)
        lookup = self.index.__getitem__
        for i, text in enumerate(texts):
            if text:
                pieces = self._pieces(text)
                sizes[i] = len(pieces)
                words.append(np.fromiter(map(lookup, pieces), np.int64, len(pieces)))
        if self.index.fresh:
            self._learn()
        word = np.concatenate(words) if words else np.empty(0, np.int64)
        count = self.count[word]
        ends = np.cumsum(count)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.repeat(self.first[word] - (ends - count), count) + np.arange(total)]
        edges = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(sizes)])]
        return ids, np.diff(edges)


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` after each text."""
    return np.insert(ids, np.cumsum(counts), end_id).astype(np.uint32), counts + 1
