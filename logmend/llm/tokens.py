"""Token ids of whole texts, with each distinct word encoded once.

Byte-pair tokenizers never merge across the place where white space follows a
word, nor where ordinary punctuation follows a letter, so a text's ids are the ids
of its words in turn, each with the white space before it.  Texts are cut there and
their words numbered as Arrow columns, many texts at a time.  A task keeps the ids of the words it has met, up to a bound, and
sends only new ones to the tokenizer, in one string.  Texts with rarer white space,
whose runs could be cut differently, go to the tokenizer whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# White space other than blank and line feed, and characters that some Unicode
# versions count as white space.
RARE_SPACE = re.compile("[^\\S \\n]|[\u180e\u200b\ufeff]")
# The bytes that these characters begin with in UTF-8.
RARE_START = np.zeros(256, bool)
RARE_START[[*range(10), *range(11, 32), 0xC2, 0xE1, 0xE2, 0xE3, 0xEF]] = True
# Bytes of plain letters, and of punctuation that is cut off after one.
LETTER = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))
PUNCTUATION = np.isin(np.arange(256), list(b"!\"#$%&()*+,-./:;<=>?@[]_|"))
# A word put between new words; its id tells where each one ends.
MARK = " 0"
# Longer words, and new ones once the table is full, are encoded each time;
# the frequent words are in the table by then.
MAX_KEPT_CHARS = 40
MAX_KEPT_WORDS = 400_000
# Characters of the texts that are taken together.
GROUP_CHARS = 4_000_000


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids with one tokenizer file."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Strings of special tokens inside a text are ordinary text.
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        self.mark = np.frombuffer(self._encode([MARK])[0], "<u4")

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words that begin with white space, end without, and hold no ``0``."""
        out = []
        for i in range(0, len(words), 1000):
            some = words[i:i + 1000]
            ids = self._encode([MARK.join([*some, ""])])[0]
            ends = np.flatnonzero(np.frombuffer(ids, "<u4") == self.mark[0]) * 4
            if len(self.mark) == 1 and len(ends) == len(some):
                out += [ids[a:b] for a, b in zip([0, *(ends + 4).tolist()], ends.tolist())]
            else:
                out += self._encode(some)
        return out

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of different words, from the table where it has them."""
        known = self.known
        new = [w for w in words if w not in known]
        plain = [w for w in new if w[0] in " \n" and w[-1] not in " \n" and "0" not in w]
        known.update(zip(plain, self._encode_words(plain)))
        others = [w for w in new if w not in known]
        known.update(zip(others, self._encode(others)))
        out = list(map(known.__getitem__, words))
        room = MAX_KEPT_WORDS - len(known) + len(new)
        for i, w in enumerate(new):
            if i >= room or len(w) > MAX_KEPT_CHARS:
                del known[w]
        return out

    def ids(self, text: str | None) -> bytes:
        """The ids of a whole text; none for null or empty text."""
        return next(self.ids_of([text]))

    def ids_of(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text."""
        if not any(texts):
            yield from (b"" for _ in texts)
            return
        raw = [(t or "").encode() for t in texts]
        ends = np.cumsum([0, *map(len, raw)])
        data = b"".join(raw)
        chars = np.frombuffer(data, np.uint8)
        owners = np.searchsorted(ends, np.flatnonzero(RARE_START[chars]), "right") - 1
        rare = {i for i in np.flatnonzero(np.bincount(owners)).tolist() if RARE_SPACE.search(texts[i])}
        # A letter between U+00C0 and U+00FF is the byte C3 and one more; two of these are signs.
        letter = LETTER[chars]
        letter[1:] |= (chars[:-1] == 0xC3) & (chars[1:] != 0x97) & (chars[1:] != 0xB7)
        space = (chars == 32) | (chars == 10)
        first = np.zeros(len(chars) + 1, bool)
        first[1:-1] = space[1:] & ~space[:-1] | PUNCTUATION[chars[1:]] & letter[:-1]
        first[ends] = True
        starts = np.flatnonzero(first)
        words = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [
            None, pa.py_buffer(starts.astype("<i8")), pa.py_buffer(data)]).dictionary_encode()
        found = pa.array(self._word_ids(words.dictionary.to_pylist()), pa.large_binary()).take(words.indices)
        _, at, joined = found.buffers()
        cuts = np.frombuffer(at, "<i8")[np.searchsorted(starts, ends)].tolist()
        joined = memoryview(joined)
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            yield self._encode([texts[i]])[0] if i in rare else bytes(joined[a:b])


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The task process's encoder for a tokenizer file."""
    return Encoder(path)


def encode_texts(texts: Iterable[str | None], path: str, end_id: int) -> Iterator[bytes]:
    """Ids of each text followed by ``end_id``, as little-endian 32-bit bytes."""
    end = np.array([end_id], "<u4").tobytes()
    enc = encoder(path)
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= GROUP_CHARS:
            yield from (ids + end for ids in enc.ids_of(group))
            group, size = [], 0
    yield from (ids + end for ids in enc.ids_of(group))
