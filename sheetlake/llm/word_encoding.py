"""Token ids of whole texts, word by word, for tokenizers that never merge across white space."""

from __future__ import annotations

import functools

from tokenizers import Tokenizer

from .token_counts import byte_characters

# Bytes that the words with their ids take, which a worker keeps. Beyond it the store starts afresh.
MAX_KEPT_BYTES = 64 << 20
# Objects and dictionaries take about this many bytes for a word besides its letters and ids.
ENTRY_BYTES = 220
# Longer words, such as texts of scripts without spaces, are not kept.
LONGEST_KEPT = 100
# Words that show whether a tokenizer drops case and white space and encodes words one by one.
_PROBES = ["one", "TWO", ",.", "three,", "<3", "'s", "École", "one", "x"]


class WordEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit integers.

    A text's ids are those of its words in a row, and words repeat.  New words go to
    the library; the ids of a word that is a run of letters come straight from its merge model.
    Raises ValueError for tokenizers that work otherwise.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.characters = str.maketrans({i: c for i, c in enumerate(byte_characters())})
        highest = max(self.tokenizer.get_vocab().values())
        self.id_bytes = [i.to_bytes(4, "little") for i in range(highest + 1)]
        self.words: dict[str, bytes] = {}
        self.stems: dict[str, bytes] = {}
        self.kept_bytes = 0
        added = self.tokenizer.get_added_tokens_decoder().values()
        if (any(t.lstrip or t.rstrip or t.single_word or t.content.isalpha() or " " in t.content for t in added)
                or any(self._word(word) != self.direct(word) for word in _PROBES)
                or self.encode(" \n".join(_PROBES)) != self.direct(" \n".join(_PROBES))):
            raise ValueError("only tokenizers that drop case and white space and encode words one by one are supported")

    def direct(self, text: str) -> bytes:
        """Ids of a text from the library."""
        return b"".join([self.id_bytes[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids])

    def _stem(self, stem: str) -> bytes:
        """Ids of a run of Latin-1 letters, which lower-casing and composing leave one run."""
        lower = stem.lower()
        known = self.stems.get(lower)
        if known is None:
            written = lower if lower.isascii() else lower.encode().decode("latin-1").translate(self.characters)
            known = b"".join([self.id_bytes[t.id] for t in self.model.tokenize(written)])
            if len(lower) <= LONGEST_KEPT:
                self.stems[lower] = known
        return known

    def _word(self, word: str) -> bytes:
        stem = word.rstrip(".,")
        if stem.isalpha() and (stem.isascii() or max(stem) < "\u0100"):
            mark = word[len(stem):]
            if not mark:
                return self._stem(stem)
            if mark not in self.stems:
                if len(mark) > LONGEST_KEPT:
                    return self._stem(stem) + self.direct(mark)
                self.stems[mark] = self.direct(mark)
            return self._stem(stem) + self.stems[mark]
        return self.direct(word)

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        known = self.words
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            if self.kept_bytes > MAX_KEPT_BYTES:
                known.clear()
                self.stems.clear()
                self.kept_bytes = 0
            found = {word: self._word(word) for word in set(words).difference(known)}
            short = {word: ids for word, ids in found.items() if len(word) <= LONGEST_KEPT}
            known.update(short)
            self.kept_bytes += ENTRY_BYTES * len(short) + sum(map(len, short)) + sum(map(len, short.values()))
            return b"".join([found[word] if word in found else known[word] for word in words])


@functools.lru_cache(maxsize=2)
def encoder_of(definition: str) -> WordEncoder:
    return WordEncoder(definition)
