"""Token ids of whole text batches, encoding each distinct word once."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import regex
from tokenizers import Tokenizer

from tripsift.llm.text import TextBatch, runs

_CACHED_WORDS = 1 << 20
_JOINED = 4096
# Words of these characters are split by the pattern alone: normalisation changes only their case.
_SIMPLE = regex.compile("[!-~À-ÖØ-öø-ÿ]+").fullmatch


class WordTokenizer:
    """For tokenizers that drop white space, fold case and mark the end of each word piece.

    ``config`` is the text of the tokenizer's JSON file. Since such a tokenizer never looks past
    white space, a text's ids are those of its words in order. Words repeat far more often than
    they are new, and new ones are encoded together, piece by piece.
    """

    def __init__(self, config: str):
        spec = json.loads(config)
        self.tokenizer = Tokenizer.from_str(config)
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or "(?!)").search
        end = spec["model"]["end_of_word_suffix"]
        vocab = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_piece = np.zeros(max(vocab.values()) + 1, bool)
        self.ends_piece[[i for t, i in vocab.items() if t.endswith(end)]] = True
        self._forget()

    def _forget(self) -> None:
        self.row: dict[int, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def _encode_each(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces and how many each has. Pieces are encoded in one text; should the
        ends not add up, each is encoded by itself."""
        ids, lengths = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for at in range(0, len(pieces), _JOINED):
            part = pieces[at : at + _JOINED]
            found = np.array(self.tokenizer.encode(" ".join(part), add_special_tokens=False).ids, np.uint32)
            ends = np.flatnonzero(self.ends_piece[found])
            if len(ends) == len(part) and ends[-1] == len(found) - 1:
                ids.append(found)
                lengths.append(np.diff(ends, prepend=-1))
            else:
                each = self._encode_each(part)
                ids += [np.array(e, np.uint32) for e in each]
                lengths.append(np.array([len(e) for e in each]))
        return np.concatenate(ids), np.concatenate(lengths)

    def _learn(self, words: list[str], hashes: list[int]) -> None:
        pieces: dict[str, int] = {}
        whole: list[str] = []
        used: list[int] = []
        counts: list[int] = []
        for w in words:
            if _SIMPLE(w) and not self.special(w):
                own = self.pattern.findall(w)
                used += [pieces.setdefault(p, len(pieces)) for p in own]
                counts.append(len(own))
            else:
                whole.append(w)
                used.append(-len(whole))
                counts.append(1)
        ids, lengths = self._encode_pieces(list(pieces))
        if whole:
            each = self._encode_each(whole)[::-1]
            ids = np.concatenate([ids, *(np.array(e, np.uint32) for e in each)])
            lengths = np.concatenate([lengths, [len(e) for e in each]])
        at = np.array(used, np.int64)
        starts = np.cumsum(lengths) - lengths
        borders = np.concatenate([[0], np.cumsum(lengths[at])])[np.concatenate([[0], np.cumsum(counts)])]
        self.row.update(zip(hashes, range(len(self.starts), len(self.starts) + len(words))))
        self.starts = np.concatenate([self.starts, len(self.ids) + borders[:-1]])
        self.lengths = np.concatenate([self.lengths, np.diff(borders)])
        self.ids = np.concatenate([self.ids, ids[runs(starts[at], lengths[at])]])

    def encode(self, b: TextBatch, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end_id``, and the border of each text.

        The batch has to be folded to lower case, which such a tokenizer would do anyway.
        """
        codes, distinct = pd.factorize(b.hashes())
        first = np.zeros(len(distinct), np.int64)
        first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
        if len(self.row) > _CACHED_WORDS:
            self._forget()
        keys = distinct.tolist()
        new = [i for i, h in enumerate(keys) if h not in self.row]
        if new:
            raw = b.data.tobytes()
            at = first[new]
            words = [raw[s:e].decode("utf-8", "replace") for s, e in zip(b.starts[at].tolist(), (b.starts + b.lengths)[at].tolist())]
            self._learn(words, [keys[i] for i in new])
        rows = np.fromiter((self.row[h] for h in keys), np.int64, len(keys))[codes] if keys else np.zeros(0, np.int64)
        lengths = self.lengths[rows]
        before = np.concatenate([[0], np.cumsum(lengths)])
        borders = before[b.first_word] + np.arange(b.n + 1)
        out = np.empty(int(borders[-1]), np.uint32)
        is_end = np.zeros(len(out), bool)
        is_end[borders[1:] - 1] = True
        out[is_end] = end_id
        out[~is_end] = self.ids[runs(self.starts[rows], lengths)]
        return out, borders
