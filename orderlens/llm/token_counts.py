"""Count the tokens of texts under a unigram vocabulary, without encoding them.

A Viterbi pass over the vocabulary's matches carries the best score and the
number of its pieces, nothing else.  Where two segmentations score the same,
the one whose last piece begins first stays, as in the tokenizer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, lru_cache

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import pieces
from orderlens.llm.common import map_texts, read_documents

#: Stretches whose counts a Python worker remembers.
REMEMBERED = 400_000


@cache
def counter(model: bytes) -> Callable[[str], int]:
    """Function that counts the tokens of a text."""
    matches = pieces.load(model).matcher(lambda piece: piece[:3])

    @lru_cache(REMEMBERED)
    def count(stretch: str) -> int:
        best: list[float | None] = [0.0] + [None] * len(stretch)
        tokens = [0] * (len(stretch) + 1)
        for last, (length, score, n) in matches(stretch):
            end = last + 1
            start = end - length
            total = best[start] + score
            if best[end] is None or total > best[end]:
                best[end] = total
                tokens[end] = tokens[start] + n
        return tokens[-1]

    return lambda text: sum(map(count, pieces.stretches(text)))


def count_tokens(docs: DataFrame, model_path: str | None = None, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """doc_id, n_tokens, n_chars (code points) of every document; an empty or
    null text has none.  ``model_path`` names a SentencePiece model file on
    the driver, by default the one in the folder TOKENIZER_DIR."""
    model = pieces.read_model(model_path)

    def counted(texts: Iterator[bytes]) -> Iterator[tuple]:
        count = counter(model)
        for data in texts:
            text = data.decode("utf-8", "replace")
            yield count(text), len(text)

    return map_texts(docs, counted, "n_tokens long, n_chars long", id_column, text_column)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document."""
    return count_tokens(read_documents(spark, data_dir))
