"""Filter interactions against a plain run of every order of the filters."""

import re
from collections import Counter, defaultdict
from itertools import permutations

from millstream.llm.filter_audit import audit_documents, document_filter_audit, level_swaps

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def failures(text: str) -> str:
    words = WORDS.findall(text)
    found = "A" if len(words) < 50 else ""
    found += "B" if 100 * len(set(words)) < 65 * len(words) else ""
    found += "C" if 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text) else ""
    return found + ("D" if set(text) & set("#$%&*|") else "")


def every_order(docs: list, labels: list) -> set[tuple]:
    """All result rows, found by filtering the documents in each order."""
    good, toxic = {d for d, q, _ in labels if q == 1}, {d for d, _, t in labels if t == 1}
    smallest = {}
    for doc, text, _ in docs:
        if doc is not None:
            smallest[text or ""] = min(doc, smallest.get(text or "", doc))
    fails, parts = [], defaultdict(list)
    for i, (doc, text, source) in enumerate(docs):
        repeated = doc is not None and smallest[text or ""] < doc
        fails.append(set(failures(text or "")) | ({"E"} if repeated else set()))
        parts[source or ""].append(i)
    rows = set()
    for part, own in parts.items():
        found, shapley = [], Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                out = [i for i in left if name in fails[i]]
                left = [i for i in left if name not in fails[i]]
                shapley[name] += len(out)
                failing = sum(name in fails[i] for i in own)
                alone = sum(fails[i] == {name} for i in own)
                lost = [sum(docs[i][0] in marked for i in out) for marked in (good, toxic)]
                found.append((part, "".join(order), step, name, len(left), len(out), failing - len(out), alone, *lost))
        rows |= {(*row, shapley[row[3]]) for row in found}
    return rows


def test_swaps_visit_every_order_once():
    for size in range(6):
        order = list(range(size))
        seen = {tuple(order)}
        swaps = list(level_swaps(size))
        for at in swaps:
            order[at], order[at + 1] = order[at + 1], order[at]
            seen.add(tuple(order))
        assert seen == set(permutations(range(size))) and len(swaps) == len(seen) - 1


def test_real_documents_match_plain_filtering(spark, small):
    docs = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text", "source").collect()]
    labels = [tuple(r) for r in spark.read.parquet(f"{small}/labels.parquet").select("doc_id", "quality", "toxic").collect()]
    got = document_filter_audit(spark, small).collect()
    expected = every_order(docs, labels)
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_odd_documents_match_plain_filtering(spark):
    long = " ".join(f"wort{i}" for i in range(200_000))
    texts = [None, "", " \t\n", "a b", "a b", "A" * 60, "w " * 60, "x y#", "x\x1cy", "é" * 30, long, long, "🙂 " * 55]
    docs = [(i, text, [None, "", "web"][i % 3]) for i, text in enumerate(texts)]
    docs += [(3, "a b", "web"), (3, "a b", "web"), (None, "a b", "web"), (90, "w " * 60, "new")]
    labels = [(0, 1, 0), (3, 0, 1), (4, 1, 1), (6, 1, None), (11, None, 1), (77, 1, 1)]
    rows = spark.createDataFrame([(*d, True) for d in docs], "doc_id long, text string, source string, digest boolean")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = audit_documents(rows, known).collect()
    expected = every_order(docs, labels)
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert audit_documents(rows.limit(0), known).collect() == []
