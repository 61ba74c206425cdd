"""Exact byte-pair token counts by rank-synchronous array merging.

Texts are cut into pre-tokens.  All pre-tokens of a batch that were not met
before lie in one ragged numpy array; in every step each of them applies its
own lowest-ranked pair, everywhere it occurs, until none has a pair left.  The
symbols that survive are the tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

#: The published split pattern of byte-level vocabularies.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Outside these ranges Unicode versions disagree on what is a letter, so the tokenizer library itself splits.
RARE = re.compile("[^\0-՗‐-⁯₠-₿ぁ-ゖァ-ヺ一-鿌가-힣]")
NONE = np.int32(2**31 - 1)
#: Pre-tokens whose counts a task remembers before it starts afresh.
REMEMBERED = 500_000
ROWS = 512


class PairMerger:
    """Counts tokens with the vocabulary of a byte-level ``tokenizer.json``."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model, added = parts["model"], parts["added_tokens"]
        if model["type"] != "BPE" or parts["normalizer"] or parts["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("only byte-level BPE without a normaliser is supported")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("added tokens that take in their surroundings are not supported")
        self.special = "|".join(re.escape(t["content"]) for t in sorted(added, key=lambda t: -len(t["content"])))
        self.prefix_space = parts["pre_tokenizer"]["add_prefix_space"]
        ids = model["vocab"]
        self.size = np.int64(max(ids.values()) + 1)
        # Bytes that print stand for themselves in the vocabulary, the others for 256 and on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(x for x in range(256) if x not in plain)}
        self.letters = str.maketrans({v: k for k, v in letters.items()})
        self.bytes = np.array([ids[letters[b]] for b in range(256)], np.int32)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([ids[a] * self.size + ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int32)

    def pieces(self, text: str) -> list[bytes]:
        if self.prefix_space or RARE.search(text):
            split = pre_tokenizers.ByteLevel(add_prefix_space=self.prefix_space).pre_tokenize_str(text)
            return [piece.translate(self.letters).encode("latin-1") for piece, _ in split]
        return [piece.encode() for piece in PIECES.findall(text)]

    def count(self, pieces: list[bytes]) -> np.ndarray:
        """Number of tokens of each (non-empty) piece."""
        counts = np.fromiter(map(len, pieces), np.int64, len(pieces))
        symbols = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), counts)
        while len(symbols) > 1:
            keys = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            ranks = np.append(np.where((self.pairs[at] == keys) & (owner[:-1] == owner[1:]), self.ranks[at], NONE), NONE)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(np.append(starts, len(owner)))
            active = np.repeat(lowest != NONE, sizes)
            chosen = np.flatnonzero(active & (ranks == np.repeat(lowest, sizes)))
            if not len(chosen):
                break
            # In a run such as "aaa" pairs overlap: every second one counts.
            first = np.append(True, np.diff(chosen) > 1)
            run = np.maximum.accumulate(np.where(first, np.arange(len(chosen)), 0))
            chosen = chosen[(np.arange(len(chosen)) - run) % 2 == 0]
            symbols[chosen] = self.merged[ranks[chosen]]
            np.subtract.at(counts, owner[chosen], 1)
            active[chosen + 1] = False  # merged into their neighbours; finished pieces leave as well
            symbols, owner = symbols[active], owner[active]
        return counts


def token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, n_bytes, n_tokens), one for each row of ``docs``.

    ``tokenizer`` is the path of a byte-level ``tokenizer.json`` that the
    driver can open.  Special tokens written in a text count as one token, and
    none are added.  Null and empty texts have no bytes and no tokens.
    """
    with open(tokenizer, encoding="utf-8") as file:
        merger = PairMerger(file.read())
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        special = re.compile(merger.special or r"(?!)")
        known: dict[bytes, int] = {}
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                texts = batch.column(1).to_pylist()
                cut = [[p for part in special.split(t) if part for p in merger.pieces(part)] for t in texts]
                if len(known) > REMEMBERED:
                    known = {}
                if new := list({p for pieces in cut for p in pieces if p not in known}):
                    known.update(zip(new, merger.count(new).tolist()))
                tokens = [sum(map(known.__getitem__, pieces)) + len(special.findall(t)) for pieces, t in zip(cut, texts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(tokens, pa.int64())],
                    names=["id", "n_bytes", "n_tokens"])

    return source.mapInArrow(counted, f"id {source.schema['id'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint")
