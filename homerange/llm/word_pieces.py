"""Count the greedy word pieces of texts without building them.

Greedy longest match takes, from left to right, the longest piece of the vocabulary that fits. A trie of the
pieces with failure links does this in one pass over a word: when no branch continues the match, the link leads to
the node where the rest of it stands, and the number of pieces completed on the way is precomputed.

Defined cases: null or empty texts have no words and no pieces; repeated rows are counted alike; other columns pass
through. Every single byte is a piece, so no word is unknown.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterable
from functools import cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, functions as F

#: Words as the vocabulary's owner splits them: a leading space belongs to the word.
WORD = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
REMEMBERED_WORDS = 500_000


class PieceCounter(dict):
    """Maps a word to its number of pieces; frequent words are remembered."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        super().__init__()
        self.branches: list[dict[int, int]] = [{}]
        final = set()
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in self.branches[node]:
                    self.branches[node][byte] = len(self.branches)
                    self.branches.append({})
                node = self.branches[node][byte]
            final.add(node)
        self.link, self.popped = [0] * len(self.branches), [0] * len(self.branches)
        self._connect(final)

    def _connect(self, final: set[int]) -> None:
        """Set each node's link, and how many pieces are complete when the match moves there."""
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for byte, node in self.branches[parent].items():
                waiting.append(node)
                if node in final:
                    self.popped[node] = 1
                else:
                    rest, done = self._follow(self.link[parent], byte)
                    self.link[node], self.popped[node] = rest, self.popped[parent] + done

    def _follow(self, node: int, byte: int) -> tuple[int, int]:
        """The node after `byte`, and the pieces completed before it."""
        done = 0
        while byte not in self.branches[node]:
            done += self.popped[node]
            node = self.link[node]
        return self.branches[node][byte], done

    def __missing__(self, word: str) -> int:
        node = total = 0
        for byte in word.encode("utf-8", "surrogatepass"):
            node, done = self._follow(node, byte)
            total += done
        while node:
            total += self.popped[node]
            node = self.link[node]
        if len(self) < REMEMBERED_WORDS:
            self[word] = total
        return total


@cache
def piece_counter(path: str) -> PieceCounter:
    """The counter for a rank file: one base64 piece and its rank on each line."""
    with open(path, "rb") as lines:
        return PieceCounter([base64.b64decode(line.split()[0]) for line in lines])


def count_pieces(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Add `n_words` and `n_pieces` to documents with a `text`."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    @F.pandas_udf("n_words long, n_pieces long")
    def count(texts: pd.Series) -> pd.DataFrame:
        pieces = piece_counter(path)
        found = (WORD.findall(text or "") for text in texts)
        return pd.DataFrame([(len(words), sum(map(pieces.__getitem__, words))) for words in found], columns=["n_words", "n_pieces"])

    counted = documents.withColumn("__counts", count("text"))
    return counted.withColumns({"n_words": F.col("__counts.n_words"), "n_pieces": F.col("__counts.n_pieces")}).drop("__counts")
