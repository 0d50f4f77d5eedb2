import random
import re

from gaslake.llm.decontamination import contamination, find_passages
from tests.llm.cases import documents, made_up_text, odd_texts

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_contamination(text, items, size=10):
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        item_words = plain_words(item)
        for w in range(max(1, len(item_words) - size + 1) if item_words else 0):
            window = item_words[w:w + size]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def benchmark(spark):
    rng = random.Random(4)
    items = [(i, made_up_text(rng, words=25)) for i in range(12)]
    items += [(12, items[0][1]), (13, "Short item"), (14, ""), (15, None), (16, "İK K"), (17, "the the the")]
    return items, spark.createDataFrame(items, "item_id long, text string")


def test_hits_equal_a_plain_search(spark):
    items, table = benchmark(spark)
    rng = random.Random(5)
    texts = odd_texts() + [made_up_text(rng, words=60) for _ in range(10)]
    for i in range(12):
        words = items[i][1].split()
        cut = rng.randrange(12)
        texts.append(made_up_text(rng, words=15) + " -- ".join(words[cut:cut + rng.randrange(8, 14)]).upper() + " end")
    texts += [items[1][1] + items[2][1] + items[1][1], "a SHORT, item!", "İk K", "the the the the"]
    found = {r["doc_id"]: r for r in contamination(documents(spark, texts), table).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        want = plain_contamination(text, items)
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["item_ids"]) == want, text
        assert found[i]["contaminated"] == (want[1] > 0)


def test_benchmark_in_broadcast_parts(spark):
    items, table = benchmark(spark)
    docs = documents(spark, [t for _, t in items])
    whole = find_passages(docs, table).collect()
    assert len(whole) > 100
    assert sorted(find_passages(docs, table, broadcast_rows=20).collect()) == sorted(whole)


def test_empty_tables(spark):
    _, table = benchmark(spark)
    assert contamination(documents(spark, []), table).count() == 0
    assert contamination(documents(spark, ["some text"]), table.limit(0)).first()["contaminated"] is False
