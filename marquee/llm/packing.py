"""Packing of tokenized documents into training sequences of equal attention cost.

Attention over a piece of n tokens costs about ``n + n * n / scale``: a linear
part for the layers and a quadratic part for attention inside the piece.
Documents are taken longest first; each goes to the sequence that is cheapest
so far and still has room.  A document that does not fit is cut there, and its
rest goes on to the next cheapest sequence.

Every task packs blocks of a fixed number of tokens on its own, so there is no
shuffle and memory does not depend on the size of a source or of the table.
The capacities of a block's sequences add up to exactly its tokens: full
sequences, then powers of two for what is left over.  Batches of such lengths
need no padding.
"""

from __future__ import annotations

import heapq
import os
import re
import struct
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, sequence_tokens long")

# A run of Latin letters and the ASCII punctuation behind it.  The tokenizer splits between the two and
# ignores case, so both halves can be looked up on their own.
_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!#-&(-/:;=?@|]*)")
# str.split() also splits at these separators, the tokenizer does not.
_SEPARATOR = re.compile(r"[\x1c-\x1f]")
_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


class _Known(dict):
    """A table that works out what it lacks."""

    def __init__(self, find):
        super().__init__()
        self.find = find

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self.find(key)
        return value


class WordTokens:
    """Token ids of whole texts, as bytes of little-endian unsigned 32-bit integers.

    The tokenizer never joins text across white space, so a text's ids are the
    ids of its words in a row.  Words repeat, so their ids are remembered.
    Between texts at most ``max_words`` are kept; a text may have more.
    """

    def __init__(self, tokenizer_file: str, max_words: int = 200_000):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.max_words = max_words
        self.words = _Known(self._word)
        self.letters = _Known(self._letters)  # runs of lower-case letters
        self.others = _Known(self._other)
        # The tokenizer's model reads bytes written as characters; this is how it writes the letters of _WORD.
        written = ByteLevel(add_prefix_space=False, use_regex=False)
        self.written = {c: written.pre_tokenize_str(chr(c))[0][0] for c in range(0x61, 0x100) if chr(c).isalpha()}

    def _word(self, word: str) -> bytes:
        if m := _WORD.fullmatch(word):
            head, tail = m.groups()
            return self.letters[head.lower()] + self.others[tail] if tail else self.letters[head.lower()]
        return self.others[word]

    def _letters(self, head: str) -> bytes:
        """Letters alone go straight to the model, which is all that is left to do for them."""
        ids = [t.id for t in self.model.tokenize(head if head.isascii() else head.translate(self.written))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _other(self, part: str) -> bytes:
        ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def ids(self, text: str) -> bytes:
        words = [w for w in _SPACE.split(text) if w] if _SEPARATOR.search(text) else text.split()
        ids = b"".join(map(self.words.__getitem__, words))
        for known in (self.words, self.letters, self.others):
            if len(known) > self.max_words:
                known.clear()
        return ids


_loaded: dict[str, WordTokens] = {}


def word_tokens(tokenizer_file: str, max_words: int = 200_000) -> WordTokens:
    """One tokenizer with its known words per Python worker and file.

    A worker keeps them for later tasks, also of other jobs; 200,000 words take about 50 MB.
    """
    if tokenizer_file not in _loaded:
        _loaded[tokenizer_file] = WordTokens(tokenizer_file)
    _loaded[tokenizer_file].max_words = max_words
    return _loaded[tokenizer_file]


def capacities(tokens: int, sequence_tokens: int) -> list[int]:
    """Lengths of sequences that hold exactly ``tokens``: full ones, then descending powers of two."""
    full, rest = divmod(tokens, sequence_tokens)
    return [sequence_tokens] * full + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def assign(lengths: list[int], sequence_tokens: int, cost_scale: float) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` of documents given by their lengths.

    Longest documents come first, equal ones in the given order; equal costs
    go to the lower sequence.
    """
    room = capacities(sum(lengths), sequence_tokens)
    size = list(room)
    open_sequences = [(0.0, s) for s in range(len(room))]
    for doc in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        start = 0
        while start < lengths[doc]:
            cost, s = open_sequences[0]
            length = min(lengths[doc] - start, room[s])
            yield doc, start, length, s, size[s] - room[s]
            start += length
            room[s] -= length
            if room[s]:
                heapq.heapreplace(open_sequences, (cost + length + length * length / cost_scale, s))
            else:
                heapq.heappop(open_sequences)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_token: int, sequence_tokens: int = 4096,
                   block_tokens: int = 1 << 22, cost_scale: float = 4096.0, known_words: int = 600_000) -> DataFrame:
    """Pack whole texts into sequences of at most ``sequence_tokens`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Every
    document ends with ``end_token``, so a null or empty text is that one
    token.  Rows that repeat are packed once each.  An empty table gives an
    empty result.

    Returns one row per piece: where it starts in its document (``start``),
    how many tokens it holds, the CRC-32 of its ids, its document's length,
    and its place in a sequence.  ``sequence_tokens`` of the result is the
    length of that sequence: the full length or a smaller power of two.

    Each Python worker remembers the ids of up to ``known_words`` words, which
    takes about 150 MB for the default; with fewer, rare words are tokenized again.
    """
    end = end_token.to_bytes(4, "little")

    def emit(block: list[tuple[object, bytes]], first: int) -> pd.DataFrame:
        lengths = [len(ids) // 4 for _, ids in block]
        size = capacities(sum(lengths), sequence_tokens)
        rows = [(block[d][0], start, n, zlib.crc32(block[d][1][4 * start:4 * (start + n)]), lengths[d],
                 first + s, offset, size[s])
                for d, start, n, s, offset in assign(lengths, sequence_tokens, cost_scale)]
        out = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])
        out["doc_id"] = out["doc_id"].astype("Int64")
        return out

    def pack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = word_tokens(tokenizer_file, known_words)
        sequence = TaskContext.get().partitionId() << 40
        block, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = (tokens.ids(text) if text else b"") + end
                block.append((doc_id, ids))
                held += len(ids) // 4
                if held >= block_tokens:
                    out = emit(block, sequence)
                    sequence = int(out["sequence_id"].max()) + 1
                    block, held = [], 0
                    yield out
        if block:
            yield emit(block, sequence)

    return docs.select("doc_id", "text").mapInPandas(pack, PIECES)


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
