"""Families of documents that share passages, cut without losing a link; the sets are made up for the tests."""

import itertools
import random

from martlet.llm import similarity


def test_quoting_documents_part_and_linked_ones_stay_together(spark):
    rng = random.Random(4)
    quoted = [rng.getrandbits(63) for _ in range(60)]
    sets = []
    for _ in range(90):
        own = [rng.getrandbits(63) for _ in range(80)]
        for _ in range(rng.randint(1, 3)):  # copies in which up to a quarter of the own shingles differ
            changed = rng.randint(0, 20)
            sets.append(sorted(set(quoted[:rng.randint(30, 60)] + own[changed:]
                                   + [rng.getrandbits(63) for _ in range(changed)])))
    rows = [(0, i, len(s), b"".join(v.to_bytes(8, "little") for v in s)) for i, s in enumerate(sets)]
    families = spark.createDataFrame(rows, "component long, doc long, size long, shingles binary")
    parted = {r["doc"]: r["component"] for r in similarity.families_by_rare_shingles(families, 80).collect()}
    linked = [(a, b) for a, b in itertools.combinations(range(len(sets)), 2)
              if 100 * len(set(sets[a]) & set(sets[b])) >= 80 * len(set(sets[a]) | set(sets[b]))]
    assert len(linked) > 20
    assert all(a in parted and parted[a] == parted[b] for a, b in linked)
    sizes = [list(parted.values()).count(c) for c in set(parted.values())]
    assert max(sizes) <= 3
