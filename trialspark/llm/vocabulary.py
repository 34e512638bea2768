"""Values of words under a ``tokenizers`` vocabulary, remembered by every worker."""

from __future__ import annotations

import re

#: A worker keeps the values of so many words, the first it meets; it works others out each time anew.
REMEMBERED = 1_000_000
#: Longer words are rare and not kept.
LONGEST = 64
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Letters, then marks that end a word or clause: by far the most frequent kind of stretch.
PLAIN = re.compile(f"([{LETTERS}]+)([.,;:!?*#%&$]*)")


class StretchValues(dict):
    """A value for every space-free stretch of text: its words' values added up.

    The vocabulary's own normalizer and splitter cut a stretch into words.  Letters with marks behind them
    are cut here by a table that the vocabulary filled, unless it cuts such a stretch in another way.
    """

    def __init__(self, tokenizer_file: str, empty):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(tokenizer_file)
        self._empty = empty
        self._words: dict[str, object] = {}
        self._special = {t.content: i for i, t in self.library.get_added_tokens_decoder().items()}
        longest_first = sorted(map(re.escape, self._special), key=len, reverse=True)
        self._specials = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        letters = [c for c in map(chr, range(256)) if re.match(f"[{LETTERS}]", c)]
        self._letters = str.maketrans({c: "".join(self._cut(c)) for c in letters})
        self._plain = PLAIN if self._cut("ÉaZ.,") == ["ÉaZ".translate(self._letters), ".,"] else re.compile("(?!)")

    def of_word(self, word: str):
        """The value of a word, given as the vocabulary's symbols."""
        raise NotImplementedError

    def of_special(self, token_id: int):
        """The value of a special string."""
        raise NotImplementedError

    def _cut(self, text: str) -> list[str]:
        normal = self.library.normalizer.normalize_str(text) if self.library.normalizer else text
        return [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]

    def _of(self, word: str):
        value = self._words.get(word)
        if value is None:
            value = self.of_word(word)
            if len(self._words) < REMEMBERED and len(word) <= LONGEST:
                self._words[word] = value
        return value

    def __missing__(self, stretch: str):
        plain = self._plain.fullmatch(stretch)
        if plain:
            value = self._of(plain[1].translate(self._letters))
            if plain[2]:
                value = value + self._of(plain[2])
        else:
            value = self._empty
            for part in self._specials.split(stretch):
                if part in self._special:
                    value = value + self.of_special(self._special[part])
                elif part:
                    for word in self._cut(part):
                        value = value + self._of(word)
        if len(self) < REMEMBERED and len(stretch) <= LONGEST:
            self[stretch] = value
        return value

    def of_text(self, text: str) -> list:
        """The values of a text's stretches, in order."""
        return list(map(self.__getitem__, text.replace("\n", " ").split(" ")))
