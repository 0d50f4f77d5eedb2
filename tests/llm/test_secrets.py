import hashlib
import random
import re

from gaslake.llm.jobs import secret_spans
from gaslake.llm.secrets import KINDS, find_secrets
from tests.llm.cases import documents, made_up_text, odd_texts

# All credentials in this file are made up.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)


def plain_spans(text):
    text = text or ""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans)


def test_base_spans_equal_plain_patterns(spark):
    rng = random.Random(6)
    pieces = ["Password: hunter2hunter", "secret=token:abcdefgh", "api_key='é", "APIKEY = \"a.b-c_d=\"", "token=ab",
              "AKIA" + "Z9" * 8, "AKIAAKIA12", "0123456789abcdef" * 2, "deadbeef", "passwd:=x", "\U0001F600 token:  qwerty12",
              "a" * 24, "xAKIA" + "Q" * 30]
    texts = odd_texts() + pieces
    texts += [" ".join(rng.sample(pieces, 6) + [made_up_text(rng, words=5)]) for _ in range(40)]
    found = {r["doc_id"]: r["spans"] for r in find_secrets(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert [tuple(s) for s in found[i] if s["kind"] < 3] == plain_spans(text), text


def test_weak_parts_need_their_complement(spark):
    key, far = "Qw3" * 12, " word" * 100
    texts = [
        f"client_id: reader7 and {key}",  # an identifier beside a key-like string
        f"client_id: reader7 {far} {key}",  # too far apart
        key,
        "client_id: reader7 at https://db.example/x",
        f"client_id: reader7 {key} https://db.example/x",
        f"AKIA{'B7' * 8} {key}",
        f"{key * 10} client_id: reader7",  # near the end of a long key, though far from its beginning
        f"client_id: reader7{' ' * 200}{key}",
        f"client_id: reader7{' ' * 201}{key}",
    ]
    names = list(KINDS)
    found = {r["doc_id"]: [names[s["kind"]] for s in r["spans"]] for r in find_secrets(documents(spark, texts)).collect()}
    assert found == {0: ["identifier", "keylike"], 1: [], 2: [], 3: [], 4: ["identifier", "keylike", "endpoint"],
                     5: ["access", "keylike"], 6: ["keylike", "identifier"], 7: ["identifier", "keylike"],
                     8: []}


def test_empty_table(spark):
    assert find_secrets(documents(spark, [])).count() == 0


def test_counts_and_digests_of_all_documents(spark, data_dir):
    tables = f"{data_dir}/odd"
    kinds = {
        "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 0, 20),
        "hex": (r"[0-9a-f]+", 0, 0, 24),
    }
    expected = {}
    for doc_id, text in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect():
        spans = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, (pattern, flags, group, least))
                 in enumerate(kinds.items()) for m in re.finditer(pattern, text or "", flags) if len(m[group]) >= least]
        joined = ",".join(s for *_, s in sorted(spans))
        expected[doc_id] = (*[sum(order == k for _, order, _ in spans) for k in range(3)], hashlib.sha256(joined.encode()).hexdigest())
    found = {r["doc_id"]: tuple(r)[1:5] for r in secret_spans(spark, tables).collect()}
    assert found == expected
    assert any(len(set(row[:3])) > 1 for row in expected.values())
