"""Brute-force reference implementations of near-duplicate detection and repeated substring removal."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np
from xxhash import xxh64_intdigest


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hash_bits = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        ),
        2,
    )


def reference_components(
    fingerprints: set[int], max_distance: int
) -> dict[int, set[int]]:
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if ((left ^ right) % 2**64).bit_count() <= max_distance and components[
            left
        ] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_strip_repeats(
    texts: list[bytes], min_length: int
) -> list[tuple[bytes, int]]:
    """Remove repeated substrings and return each text's remaining bytes and number of removed spans."""
    ngram_counts = Counter(
        text[start : start + min_length]
        for text in texts
        for start in range(len(text) - min_length + 1)
    )
    results = []
    for text in texts:
        removal_mask = np.zeros(len(text), bool)
        for start in range(len(text) - min_length + 1):
            if ngram_counts[text[start : start + min_length]] > 1:
                removal_mask[start : start + min_length] = True
        span_count = int(np.diff(removal_mask, prepend=False, append=False).sum()) // 2
        results.append(
            (np.frombuffer(text, np.uint8)[~removal_mask].tobytes(), span_count)
        )
    return results
