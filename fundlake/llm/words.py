"""Dictionary encoding of the words in a text batch, for vectorized counting of repeated n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from fundlake.llm.batches import TextBatch, is_space


def _factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as dense integer codes, one per distinct value."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


class WordIndex:
    """Words split on ASCII whitespace. `owners` maps each word to its text, `entries` to its `vocabulary` index."""

    def __init__(self, texts: TextBatch):
        in_word = ~is_space(texts.data)
        may_start = np.ones(len(in_word) + 1, bool)
        may_start[1:] = ~in_word
        may_start[texts.offsets] = True
        starts = may_start[:-1] & in_word
        data = texts.data[in_word]
        encoded = (
            TextBatch(data, np.append(np.flatnonzero(starts[in_word]), len(data)))
            .to_arrow()
            .dictionary_encode()
        )
        self.vocabulary = TextBatch.of(encoded.dictionary)
        self.entries = encoded.indices.to_numpy()
        self.counts = texts.tally(starts)
        self.owners = np.repeat(np.arange(texts.rows), self.counts)

    def repeated(self, ngram_size: int) -> np.ndarray:
        """For each text, count the words covered by an n-gram that occurs more than once in that text."""
        codes = self.owners
        for offset in range(ngram_size):
            next_word_ids = self.entries[offset:]
            codes = _factorize(
                codes[: len(next_word_ids)] * self.vocabulary.rows + next_word_ids
            )
        ngram_starts = np.flatnonzero(
            self.owners[: len(codes)] == self.owners[ngram_size - 1 :]
        )
        ngram_starts = ngram_starts[
            np.bincount(codes[ngram_starts])[codes[ngram_starts]] > 1
        ]
        covered = np.zeros(len(self.owners), bool)
        for offset in range(ngram_size):
            covered[ngram_starts + offset] = True
        return np.bincount(self.owners[covered], minlength=len(self.counts))
