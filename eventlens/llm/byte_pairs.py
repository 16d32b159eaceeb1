"""Byte-level byte-pair encoding that asks the tokenizer once for every distinct word.

Such a tokenizer first cuts a text into runs of letters, digits, signs or white
space, each with at most one space before it, and then encodes every run alone.
So a text may be cut at a space between two other characters, between a letter
and a sign or line break after it, and between a lone line break and a letter,
and the ids stay the same.
"""

from __future__ import annotations

import json
import os
import re
from itertools import chain

import numpy as np

#: The start of a text, whose first word has no space before it; no valid text holds this character.
START = "\ud800"
#: Words remembered before the memory starts anew.
WORDS_HELD = 400_000

_CUTS = re.compile(r"(?<=[A-Za-z])(?=[!-/:-@\[-`{-~\n])|(?<=[!-~]\n)(?=[A-Za-z])")
#: What is surely one run: letters, or signs without an apostrophe.
_ONE_RUN = re.compile(r" ?(?:[A-Za-zÀ-ÖØ-öø-ÿ]+|[!-&(-/:-@\[-`{-~]+)").fullmatch
#: The vocabulary writes bytes as characters: visible ones as themselves, the others in order from 256 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_SIGNS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _VISIBLE)}


class _Numbers(dict):
    """Numbers new keys in the order of their arrival."""

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        return number


class _Lists:
    """Numbered lists of ids, kept in one array."""

    def __init__(self):
        self.ids, self.starts, self.sizes = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Adds lists that follow each other in ``ids``."""
        self.starts = np.concatenate([self.starts, np.cumsum(sizes) - sizes + len(self.ids)])
        self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some lists, one after the other, and the size of each."""
        sizes = self.sizes[numbers]
        upto = np.cumsum(sizes)
        return self.ids[np.repeat(self.starts[numbers] - upto + sizes, sizes) + np.arange(sizes.sum())], sizes


class BytePairEncoder:
    """Gives the ids that the ``tokenizers`` library gives for whole texts, without added marks.

    ``definition`` is the tokenizer as JSON. One that is not byte-level, or that
    changes a text before it cuts it, encodes every text as a whole, and so
    does any for a text with white space beside a space.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        parts = json.loads(definition)
        cutter, model = parts["pre_tokenizer"] or {}, parts["model"]
        self.by_words = (cutter.get("type") == "ByteLevel" and cutter.get("use_regex", True) and not cutter["add_prefix_space"]
                         and not parts["normalizer"] and model["type"] == "BPE" and not model.get("dropout"))
        # A mark such as an end sign may span several runs.
        self.marks = [mark["content"] for mark in parts["added_tokens"]]
        self.by_words = self.by_words and not any(" " in m or m[:1].isalpha() for m in self.marks)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.forget()

    def forget(self) -> None:
        """Starts over with no remembered words."""
        self.words, self.runs = _Numbers(), _Numbers()
        self.word_ids, self.run_ids = _Lists(), _Lists()
        self.whole = np.empty(0, bool)

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Adds the ids of new words, each without the space before it or with ``START``."""
        known, parts, sizes = len(self.runs), [], []
        marked = re.compile("|".join(map(re.escape, self.marks)) or "(?!)").search
        for word in words:
            text = word[1:] if word[:1] == START else " " + word
            runs = [text] if marked(text) else _CUTS.split(text)
            parts += runs
            sizes.append(len(runs))
        of_words = np.fromiter(map(self.runs.__getitem__, parts), np.int64, len(parts))
        runs = list(self.runs)[known:]
        single, one_run, ids, lengths = list(map(_ONE_RUN, runs)), self.tokenizer.model.tokenize, [], []
        other = iter(self._whole([run for run, is_single in zip(runs, single) if not is_single]))
        for run, is_single in zip(runs, single):
            if is_single:
                run = run.replace(" ", "Ġ") if run.isascii() else run.encode().decode("latin-1").translate(_BYTE_SIGNS)
                found = [token.id for token in one_run(run)]
            else:
                found = next(other)
            ids += found
            lengths.append(len(found))
        self.run_ids.add(np.array(ids, np.uint32), np.array(lengths, np.int64))
        ids, lengths = self.run_ids.take(of_words)
        upto = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(sizes)])]
        self.word_ids.add(ids, np.diff(upto))
        whole = [not word or word[0].isspace() or word[-1].isspace() or word[:1] == START and word[1:2].isspace() or "᠎" in word
                 for word in words]
        self.whole = np.concatenate([self.whole, np.array(whole, bool)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each text has."""
        if not self.by_words:
            lists = self._whole(texts)
            return np.fromiter(chain.from_iterable(lists), np.uint32), np.fromiter(map(len, lists), np.int64)
        if len(self.words) > WORDS_HELD:
            self.forget()
        known, words = len(self.words), [(START + text).split(" ") for text in texts]
        flat = np.fromiter(map(self.words.__getitem__, chain.from_iterable(words)), np.int64)
        if len(self.words) > known:
            self._learn(list(self.words)[known:])
        bounds = np.concatenate([[0], np.cumsum([len(w) for w in words], dtype=np.int64)])
        ids, sizes = self.word_ids.take(flat)
        cuts = np.concatenate([[0], np.cumsum(sizes)])[bounds]
        odd = [i for i, any_odd in enumerate(np.logical_or.reduceat(self.whole[flat], bounds[:-1])) if any_odd] if texts else []
        if not odd:
            return ids, np.diff(cuts)
        parts = [ids[a:b] for a, b in zip(cuts, cuts[1:])]
        for i, found in zip(odd, self._whole([texts[i] for i in odd])):
            parts[i] = np.array(found, np.uint32)
        return np.concatenate(parts), np.array([len(part) for part in parts], np.int64)
