"""Whole texts to token ids, one distinct word at a time.

Byte-pair tokenizers of both supported kinds never merge across the start of a
word, so the ids of a text are the ids of its words in order. A batch of texts
is cut into words and reduced to its distinct ones in Arrow; a worker remembers
the ids of the words it has met, and only new ones go through the tokenizer.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core

MOST_WORDS = 1_000_000     # words a worker remembers, about 30 bytes each
LONGEST_WORD = 80          # longer ones are not remembered
TEXT_BYTES = 8 * 1024 * 1024  # of texts cut into words at once
ENCODED_AT_ONCE = 10_000      # new words in one call of the tokenizer
JOINED_AT_ONCE = 1_000_000    # ids put in place at once

# Two characters of Unicode white space in a row: how they split depends on the whole run.
SPACE = r"[\s\v\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
SPACES = SPACE + SPACE
# Words end before punctuation, which is often all that tells two apart.
WORD_END = r"([\p{L}\p{N}])([!-/:-@\[-`{-~])"


def runs_of(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut ``sizes`` into runs that sum to about ``most``, each of one entry at least."""
    if len(sizes):
        run = (np.cumsum(sizes) - sizes) // most
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(sizes)]
        yield from zip(cuts, cuts[1:])


def _gather(pool: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The pieces ``pool[start:start + size]`` one after another."""
    before = np.cumsum(sizes) - sizes
    return pool[np.repeat(starts - before, sizes) + np.arange(sizes.sum())]


def free_mark(texts: pa.Array) -> str:
    """Two private-use characters that stand next to each other in no text.

    They differ, so a cut made with them is found again whatever stands around it.
    """
    return next(a + b for a, b in permutations(map(chr, range(0xE000, 0xF8FF)), 2) if not pc.any(pc.match_substring(texts, a + b)).as_py())


class WordEncoder:
    """Encodes texts with a tokenizer file and remembers the words it has met.

    With ``plain``, the tokenizer's control strings in a text are ordinary
    text; else they get the ids that control the model. ``keeps_spaces`` tells
    whether the tokenizer counts a space to the word behind it (byte-level) or
    drops white space altogether.
    """

    control: str | None = None  # pattern of control strings, which are never cut

    def __init__(self, tokenizer_file: str, plain: bool = True):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = plain
        if not plain:
            self.control = "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or None
        self.keeps_spaces = bool(self.tokenizer.encode("\n", add_special_tokens=False).ids)
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _split(self, texts: pa.Array) -> pa.ListArray:
        if not self.keeps_spaces:
            texts = pc.replace_substring_regex(pc.replace_substring(texts, "\n", " "), WORD_END, r"\1 \2")
            return pc.split_pattern(texts, " ")
        # Cut before each space and around each line end.
        mark = free_mark(texts)
        cut = pc.replace_substring(pc.replace_substring(texts, " ", mark + " "), "\n", f"{mark}\n{mark}")
        cut = pc.replace_substring_regex(cut, WORD_END, rf"\1{mark}\2")
        return pc.split_pattern(pc.if_else(pc.match_substring_regex(texts, SPACES), texts, cut), mark)

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        return [e.ids for at in range(0, len(words), ENCODED_AT_ONCE)  # the library's results are large
                for e in self.tokenizer.encode_batch_fast(words[at:at + ENCODED_AT_ONCE], add_special_tokens=False)]

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A pool of ids, and where in it each of the distinct ``words`` starts and how many ids it has."""
        known = pc.index_in(words, value_set=self.words)
        new = words.filter(known.is_null())
        made = self._encode_words(new.to_pylist())
        sizes = np.fromiter(map(len, made), np.int64, len(made))
        pool = np.concatenate([self.ids, np.fromiter(chain.from_iterable(made), np.int32, sizes.sum())])
        starts = np.append(self.starts, self.starts[-1] + np.cumsum(sizes))
        at = known.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        at[at < 0] = len(self.words) + np.arange(len(new))
        short = pc.less_equal(pc.utf8_length(new), LONGEST_WORD)
        if len(self.words) < MOST_WORDS:
            kept = np.flatnonzero(short.to_numpy(zero_copy_only=False))
            old = len(self.words)
            self.words = pa.concat_arrays([self.words, new.filter(short)])
            self.ids = np.concatenate([self.ids, _gather(pool, starts[old + kept], sizes[kept])])
            self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(sizes[kept]))
        return pool, starts[at], starts[at + 1] - starts[at]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order; null texts count as empty."""
        texts = texts.fill_null("")
        for begin, end in runs_of(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64), TEXT_BYTES):
            block = texts.slice(begin, end - begin)
            whole = {}
            if self.control:
                holds = pc.match_substring_regex(block, self.control)
                whole = {k: block[k].as_py() for k in np.flatnonzero(holds.to_numpy(zero_copy_only=False)).tolist()}
                block = pc.if_else(holds, "", block)
            split = self._split(block)
            words = split.flatten().dictionary_encode()
            pool, starts, sizes = self._look_up(words.dictionary)
            at = words.indices.to_numpy()
            cuts = np.append(0, np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False)))
            total = np.append(0, np.cumsum(sizes[at]))[cuts]  # ids before each text
            for a, b in runs_of(np.diff(total), JOINED_AT_ONCE):
                some = at[cuts[a]:cuts[b]]
                ids = _gather(pool, starts[some], sizes[some])
                for k, own in enumerate(np.split(ids, total[a + 1:b] - total[a]), a):
                    yield np.array(self.tokenizer.encode(whole[k], add_special_tokens=False).ids, np.int32) if k in whole else own
        pa.default_memory_pool().release_unused()


@lru_cache(maxsize=4)
def word_encoder(tokenizer_file: str, plain: bool = True) -> WordEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return WordEncoder(tokenizer_file, plain)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder`` or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
