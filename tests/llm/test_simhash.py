"""Test SimHash, the Gray-order index and connected components against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64

from deskclock.llm import gray_index
from deskclock.llm.gray_index import GrayIndex, gray_rank
from deskclock.llm.simhash import simhash
from tests.llm.corpora import (
    prose,
)


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0d]+", lowercased)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxh64(" ".join(shingle).encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(
    codes: dict[int, int], max_distance: int
) -> dict[int, int]:
    components = {node: {node} for node in codes}
    for left, right in combinations(codes, 2):
        if ((codes[left] ^ codes[right]) % 2**64).bit_count() <= max_distance:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return {node: min(members) for node, members in components.items()}


def generate_random_walks(seed: int, num_walks: int, num_steps: int) -> list[int]:
    """Return the distinct 64-bit codes of random walks that flip one to four bits per step."""
    rng, codes = random.Random(seed), set()
    for _ in range(num_walks):
        code = rng.getrandbits(64)
        for _ in range(num_steps):
            codes.add(code)
            code ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3, 4]))
            )
    return sorted(codes)


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "two\vWORDS",
        "a b a b a b",
        "É\u00a0x y\x1cz w",
        prose(0, 40_000),
    ],
    ids=len,
)
def test_simhash_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash(text.encode()) % 2**64 == reference_simhash(text)


def test_gray_rank_inverts_gray_code():
    ranks = np.random.default_rng(0).integers(0, 2**64, 100, np.uint64)
    assert (gray_rank(ranks ^ ranks >> np.uint64(1)) == ranks).all()


@pytest.mark.parametrize("max_distance", [0, 1, 2, 5])
@pytest.mark.parametrize(
    "codes", [[7], list(range(130)), generate_random_walks(1, 12, 25)], ids=len
)
def test_index_finds_each_pair_within_hamming_distance_once(
    codes, max_distance, monkeypatch
):
    monkeypatch.setattr(gray_index, "MAX_FRONTIER", 100)
    index = GrayIndex(np.array(codes, np.uint64))
    batches = [
        index.codes[np.c_[pairs]].tolist() for pairs in index.close_pairs(max_distance)
    ]
    expected = [
        [a, b] for a, b in combinations(codes, 2) if (a ^ b).bit_count() <= max_distance
    ]
    assert sorted(sorted(pair) for batch in batches for pair in batch) == expected
