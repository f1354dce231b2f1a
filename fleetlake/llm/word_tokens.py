"""Token ids by a word-level BPE vocabulary file of the tokenizers library."""

from __future__ import annotations

import hashlib
import json
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlake.llm.merging import GAP, PairMerges, PieceTable, assemble

# Bytes that stand for themselves in the vocabulary; others follow from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
# Latin, Greek and Cyrillic, printed. Whether newer signs are letters depends on
# the Unicode version, so the library splits words that hold others.
PLAIN = regex.compile(r"[\x21-\x7E\xA1-ԯ]+").fullmatch
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall


class WordCodec:
    """Encodes texts as the library does, but each different word only once.

    No piece of the vocabulary's split reaches over a space, and neither does its
    clean-up of characters, so words can be encoded apart from each other.
    """

    def __init__(self, vocabulary: str):
        self.library = Tokenizer.from_str(vocabulary)
        self.library.encode_special_tokens = True
        model = json.loads(vocabulary)["model"]
        ids, merges = model["vocab"], model["merges"]
        spare = iter(range(256, 512))
        signs = [chr(b if b in PRINTABLE else next(spare)) for b in range(256)]
        self.inner = np.array([ids[s] for s in signs])
        self.last = np.array([ids[s + model["end_of_word_suffix"]] for s in signs])
        left, right, product = np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges]).T
        self.merges = PairMerges(left, right, np.arange(len(merges)), product)
        self.table = PieceTable(self.encode_words)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each word has."""
        plain = [k for k, w in enumerate(words) if PLAIN(w)]
        clean = self.library.normalizer.normalize_str(" ".join([words[k] for k in plain])).split()
        split = list(map(PIECE, clean))
        data = [p.encode() for p in chain.from_iterable(split)]
        ends = np.cumsum([len(d) for d in data], dtype=np.int64)
        text = np.frombuffer(b"".join(data), np.uint8)
        symbols = self.inner[text]
        symbols[ends - 1] = self.last[text[ends - 1]]
        ids, sizes, singly = self.merges.merge(np.insert(symbols, np.append(0, ends), GAP))
        bounds = np.append(0, np.cumsum([len(s) for s in split], dtype=np.int64))
        by_word = np.diff(np.append(0, np.cumsum(sizes))[bounds])
        apart = set(range(len(words))) - set(plain)
        apart |= {plain[k] for k in (np.searchsorted(bounds, list(singly), side="right") - 1).tolist()}
        rest = sorted(apart)
        found = self.library.encode_batch([words[k] for k in rest], add_special_tokens=False)
        others = {k: e.ids for k, e in zip(rest, found)}
        return assemble(len(words), np.array(plain, np.int64), ids, by_word, others)

    def encode(self, texts: pd.Series) -> list[bytes]:
        return self.table.join((t or "").replace("\n", " ").split(" ") for t in texts)


_codecs: dict[str, WordCodec] = {}


def token_ids(text: Column, vocabulary: str) -> Column:
    """Token ids of every text as little-endian unsigned 32-bit integers, without
    special tokens. Null and empty texts have none. ``vocabulary`` is the content
    of a tokenizer file."""
    key = hashlib.sha256(vocabulary.encode()).hexdigest()

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        if key not in _codecs:
            _codecs[key] = WordCodec(vocabulary)
        return pd.Series(_codecs[key].encode(texts), dtype=object)

    return ids(text)
