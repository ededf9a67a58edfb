"""Short fingerprints whose agreement estimates how alike two texts are.

One-permutation MinHash over five-word shingles: each shingle hash falls into
one of ``BINS`` bins and the smallest of a bin counts. An empty bin borrows
from a bin chosen by a fixed random sequence, the same for every text, until it
meets a filled one. Only the lowest ``BITS`` bits of each bin are stored;
``likeness`` corrects for the matches that so few bits make by chance.
"""

from __future__ import annotations

import base64
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.llm.shingles import mix, shingle_hashes

BINS, BITS, WIDTH = 512, 4, 5
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
TEXTS_AT_ONCE = 200


@cache
def _lender(attempt: int) -> np.ndarray:
    """The bin that each bin asks at this attempt."""
    return (mix(np.arange(BINS, dtype=np.uint64) + np.uint64(BINS * (attempt + 1))) % np.uint64(BINS)).astype(np.int64)


def densify(bins: np.ndarray) -> np.ndarray:
    """Fill the empty bins of every row that has a filled one."""
    filled = bins != EMPTY
    rows, empty = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    out, attempt = bins.copy(), 0
    while len(rows):
        lender = _lender(attempt)[empty]
        found = filled[rows, lender]
        out[rows[found], empty[found]] = bins[rows[found], lender[found]]
        rows, empty = rows[~found], empty[~found]
        attempt += 1
    return out


def fingerprint_texts(texts: list[str | None]) -> list[str]:
    """Base64 fingerprint of each text; equal texts have equal ones and texts without words have ''."""
    sets = shingle_hashes([(t or "").encode() for t in texts], WIDTH)
    bins = np.full((len(sets), BINS), EMPTY)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    hashes = np.concatenate([*sets, np.zeros(0, np.uint64)])
    order = np.argsort(hashes)[::-1]  # the smallest of a bin is written last
    bins[rows[order], (mix(hashes) >> np.uint64(55)).astype(np.int64)[order]] = hashes[order]
    # Scrambled with the bin's number, so that one value held by many bins does not match another in all of them.
    low = (mix(densify(bins) + np.arange(BINS, dtype=np.uint64)) & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    packed = low[:, ::2] << BITS | low[:, 1::2]
    return [base64.b64encode(p.tobytes()).decode() if len(s) else "" for p, s in zip(packed, sets, strict=True)]


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column; NULL counts as empty."""
    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        texts = texts.tolist()
        return pd.Series([f for at in range(0, len(texts), TEXTS_AT_ONCE)
                          for f in fingerprint_texts(texts[at:at + TEXTS_AT_ONCE])], dtype=object)

    return of(text)


def likeness(left: Column, right: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the shingle sets behind two fingerprints.

    Two empty fingerprints are alike (1), an empty and a full one are not (0).
    """
    @F.pandas_udf("double")
    def of(a: pd.Series, b: pd.Series) -> pd.Series:
        result = (a == b).to_numpy(float)
        both = np.flatnonzero((a != "") & (b != ""))
        x, y = (np.frombuffer(b"".join(map(base64.b64decode, s.iloc[both])), np.uint8).reshape(len(both), BINS * BITS // 8)
                for s in (a, b))
        differ = x ^ y
        same = ((differ >> BITS == 0).mean(axis=1) + (differ & ((1 << BITS) - 1) == 0).mean(axis=1)) / 2
        chance = 2.0 ** -BITS
        result[both] = np.clip((same - chance) / (1 - chance), 0, 1)
        return pd.Series(result)

    return of(left, right)
