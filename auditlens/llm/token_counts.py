"""Token counts of texts under a byte-level BPE vocabulary.

A count needs no token ids: every merge makes two symbols one, so a piece of
text has as many tokens as it has bytes, less the merges made in it. Each
distinct piece is merged once per worker and then looked up.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from auditlens.llm.batches import slices, with_columns
from auditlens.llm.bpe import byte_letters
from auditlens.llm.common import ship_package

#: How byte-level vocabularies cut a text into pieces that are merged on their own:
#: English endings, then letters, digits and other signs, each with one blank before them, then white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
PIECES_KEPT = 300_000


class TokenCounter(dict):
    """Number of tokens of each piece met so far."""

    def __init__(self, definition: str):
        super().__init__()
        content = json.loads(definition)
        self.symbols = {letter: byte for byte, letter in enumerate(byte_letters())}
        self.ranks: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(content["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            made = self.symbols.setdefault(left + right, len(self.symbols))
            self.ranks[self.symbols[left], self.symbols[right]] = rank, made
        special = sorted((token["content"] for token in content.get("added_tokens", [])), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def __missing__(self, piece: str) -> int:
        count = self[piece] = self.merged_length(piece.encode())
        return count

    def merged_length(self, data: bytes) -> int:
        """Bytes less merges: the adjacent pair of lowest rank is merged until none is left.

        Symbols are linked both ways. The queue may hold pairs that have changed
        since they were put in; these are passed over.
        """
        symbols, count = list(data), len(data)
        following, preceding = list(range(1, count + 1)), list(range(-1, count - 1))
        ranks = self.ranks
        queue = [(*ranks[pair], at) for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(queue)
        end = len(data)
        while queue:
            rank, made, at = heapq.heappop(queue)
            right = following[at]
            if symbols[at] < 0 or right == end or ranks.get((symbols[at], symbols[right])) != (rank, made):
                continue
            symbols[at], symbols[right] = made, -1
            following[at] = after = following[right]
            count -= 1
            if after < end:
                preceding[after] = at
                if (pair := (made, symbols[after])) in ranks:
                    heapq.heappush(queue, (*ranks[pair], at))
            if (before := preceding[at]) >= 0 and (pair := (symbols[before], made)) in ranks:
                heapq.heappush(queue, (*ranks[pair], before))
        return count

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; a special string written in it is one token."""
        if not text:
            return 0
        if len(self) > PIECES_KEPT:
            self.clear()
        if self.special is None or not self.special.search(text):
            return sum(map(self.__getitem__, PIECES.findall(text)))
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, PIECES.findall(part))) for part in parts)


@lru_cache(maxsize=2)
def counter(definition: str) -> TokenCounter:
    """One counter for all tasks of a worker."""
    return TokenCounter(definition)


def count_tokens(df: DataFrame, definition: str, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """Replace the text column by the number of its tokens.

    ``definition`` is the content of a vocabulary file in the JSON format of the
    ``tokenizers`` library, of the byte-level kind. Null and empty texts have no
    token. Texts are read whole, whatever their length; a column already called
    ``count`` is replaced and all others are passed on.
    """
    ship_package(df.sparkSession)
    sent = df.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(sent.value)
        for batch in slices(batches):
            texts = batch.column(batch.schema.get_field_index(text)).to_pylist()
            yield with_columns(batch, {text}, **{count: pa.array(map(tokens.count, texts), pa.int64())})
        tokens.clear()  # the worker lives on and may do other work next

    fields = [f for f in df.schema.fields if f.name not in (text, count)]
    return df.mapInArrow(run, T.StructType([*fields, T.StructField(count, T.LongType())]))
