"""Shared helpers for the corpus tests. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict

import xxhash
from pyspark.sql.functions import lit

from veilframe.plans.shaping import create_local_df

LONG_TEXT = " ".join(f"Word{i % 5003}," for i in range(130_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two  WORDS",
    "12 34 -- 56",
    "Ünï ÇA 🙁 漢字\u00a0\u2003 e\u0301 \x00\x1f ΣΑΣ",
    "x" * 20_000,
    "line\n\nbreaks\n \n  and   gaps \n",
]


def make_documents_df(spark, texts):
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_local_df(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).coalesce(2)


def with_extra_columns(df, *names):
    """Add columns whose names could collide with an operator's own columns, plus one with a dotted name."""
    return df.withColumns(dict.fromkeys([*names, "a.b"], lit("mine")))


def prose(seed, words=200, syllables="ta ri mon el su ka do ven"):
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(words)
    )


def reference_simhash(text, shingle_size, weight_fn=lambda count: count):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    shingles = Counter(
        b" ".join(words[start : start + shingle_size]) for start in starts
    )
    weighted_hashes = [
        (xxhash.xxh64_intdigest(shingle, 42), weight_fn(count))
        for shingle, count in shingles.items()
    ]
    bits = sum(
        1 << bit
        for bit in range(64)
        if sum(weight if h >> bit & 1 else -weight for h, weight in weighted_hashes) > 0
    )
    return to_signed_int64(bits)


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def make_clustered_fingerprints(seed):
    """Generate boundary values, random walks of 1-4 bit flips per step, and a dense cluster around one fingerprint."""
    rng = random.Random(seed)
    fingerprints = [0, 1, -1, -(2**63), 2**63 - 1]

    def flip_random_bits(value, count, positions=range(64)):
        return to_signed_int64(
            value ^ sum(1 << bit for bit in rng.sample(positions, count))
        )

    for _ in range(60):
        fingerprints.append(to_signed_int64(rng.getrandbits(64)))
        for _ in range(5):
            fingerprints.append(flip_random_bits(fingerprints[-1], rng.randint(1, 4)))
    return fingerprints + [
        flip_random_bits(fingerprints[7], rng.randint(0, 4), range(20, 64, 2))
        for _ in range(400)
    ]


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    neighbours, component_ids = defaultdict(list), {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids
