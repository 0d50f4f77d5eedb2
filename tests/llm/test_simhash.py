import random
import re

import xxhash

from gaslake.llm.simhash import near_duplicates, near_prints
from tests.llm.cases import documents, made_up_text, odd_texts
from tests.llm.test_components import smallest_reachable


def plain_fingerprint(text, size=3):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    base = [made_up_text(rng, words=200) for _ in range(40)]
    near = [t.replace(t.split()[k], "changed", 1) for k, t in enumerate(base[:20])]
    texts = base + near + base[:5] + [t.upper() for t in base[:5]] + odd_texts()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    links = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2]
    want = smallest_reachable(links)
    found = near_duplicates(documents(spark, texts)).collect()
    assert len(found) == len(texts)
    assert {r["doc_id"]: r["fingerprint"] for r in found} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r["doc_id"]: r["component_id"] for r in found} == want
    assert sum(k != v for k, v in want.items()) > 10


def test_every_near_pair_is_found(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(300)}
    centre = rng.getrandbits(64)
    prints |= {centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(300)}
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    mask = (1 << 64) - 1
    for bits in (1, 2):
        want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= bits}
        found = near_prints(spark.createDataFrame([(p,) for p in signed], "print long"), bits)
        assert {tuple(sorted(r)) for r in found.collect()} == want


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
