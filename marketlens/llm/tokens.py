"""Token ids of whole texts, word by word through a cache."""

from __future__ import annotations

import functools
import string
import struct
import unicodedata
from pathlib import Path

from tokenizers import Tokenizer

#: Words kept with their ids in one Python worker, about 200 MB.
WORDS_KEPT = 1_000_000
#: Marks that are always parted from a letter or digit before them. A special token may end in ``>``.
ENDINGS = string.punctuation.replace(">", "").encode()


def byte_letters() -> str:
    """The printable letter that byte-level vocabularies write for each byte: itself if printable, else from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in plain else next(others)) for b in range(256))


BYTE_LETTERS = byte_letters()


class WordIds(dict):
    """Maps a word's UTF-8 bytes to its token ids, as little-endian 32-bit integers.

    It serves tokenizers that drop white space and never join tokens across it, so a text's
    ids are those of its words in turn. Words of lower-case letters go straight to the
    vocabulary's merges; all others take the whole tokenizer.
    """

    def __init__(self, definition: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.merge = self.tokenizer.model.tokenize

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= WORDS_KEPT:
            self.clear()
        text = word.decode()
        if word.isalpha() and word.islower():
            ids = [token.id for token in self.merge(text)]
        elif text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text):
            ids = [token.id for token in self.merge(word.decode("latin-1").translate(BYTE_LETTERS))]
        elif (stem := word.rstrip(ENDINGS)) != word and stem.decode().lower()[-1:].isalnum():
            self[word] = found = self[stem] + self[word[len(stem):]]
            return found
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self[word] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def of(self, text: str | None) -> bytes:
        """Ids of a text; none if it is null."""
        data = (text or "").encode()
        # Marks such as <|endoftext|> count in their own spelling only.
        words = data.split() if b"<|" in data else data.lower().split()
        return b"".join(map(self.__getitem__, words))


@functools.lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """The cache of a tokenizer definition; it outlives tasks in a reused Python worker."""
    return WordIds(definition)


def load(path: str) -> str:
    """A tokenizer's definition, read once where the job starts and sent along with its tasks."""
    return Path(path).read_text(encoding="utf-8")
