"""The filter audit against a plain run of every order."""

import re
from itertools import permutations

from dinerlytics.llm import filter_audit

WORDS = [f"w{i}" for i in range(250)]
# Made-up texts that fail different filters.
TEXTS = [
    " ".join(WORDS), " ".join(WORDS), "short", "", None, "a b " * 300, " ".join(WORDS) + " 5 % off", "LOUD " * 250, "A # b",
    "\t".join(WORDS) + "\x0b\r\nend", "été un " + " ".join(WORDS), " ".join(WORDS), "x" * 300_000, "LOUD " * 250,
]


def plain_audit(rows, labels):
    seen, failed = {}, []
    for doc_id, text, _ in sorted(rows, key=lambda row: row[0]):
        seen.setdefault(text or "", doc_id)
    for doc_id, text, lang in rows:
        text = text or ""
        words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
        failed.append((lang or "", doc_id, {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": seen[text] < doc_id,
        }))
    out = {}
    for part in {p for p, _, _ in failed}:
        docs = [(i, f) for p, i, f in failed if p == part]
        sums = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                removed = [d for d in left if d[1][name]]
                left = [d for d in left if not d[1][name]]
                sums[name] += len(removed)
                marks = [labels.get(i, (None, None)) for i, _ in removed]
                out[part, "".join(order), step] = [
                    len(left), len(removed), sum(f[name] for _, f in docs) - len(removed), sum(f[name] and sum(f.values()) == 1 for _, f in docs),
                    sum(q == 1 for q, _ in marks), sum(t == 1 for _, t in marks), name,
                ]
        for key, row in out.items():
            if key[0] == part:
                row[-1] = sums[row[-1]]
    return out


def audited(spark, rows, labels):
    docs = spark.createDataFrame([(*row, "other") for row in rows], "doc_id long, text string, lang string, quality string")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    return filter_audit.audit_documents(docs, labels).drop("filter").collect()


def test_every_order_and_step(spark):
    rows = [(i * 3, text, [None, "en", "", "fr"][i % 4]) for i, text in enumerate(TEXTS)]
    labels = [(0, 1, 0), (3, 0, 1), (6, None, 1), (9, 1, 1), (21, 1, None), (33, 1, 1), (999, 1, 1)]
    got = audited(spark, rows, labels)
    want = plain_audit(rows, {i: (q, t) for i, q, t in labels})
    assert {tuple(row[:3]): list(row[3:]) for row in got} == want and len(got) == 3 * 120 * 5


def test_empty_table_repeated_and_missing_ids(spark):
    assert audited(spark, [], []) == []
    # The same document twice, one without id, and a later copy of both.
    got = audited(spark, [(1, "a", "en"), (1, "a", "en"), (None, "a", "en"), (2, "a", "en")], [(1, 1, 0), (1, 0, 1)])
    first = {row["filter_order"]: row for row in got if row["step"] == 1}
    assert first["EABCD"]["removed"] == 1 and first["ABCDE"]["removed"] == 4 and first["ABCDE"]["good_lost"] == first["ABCDE"]["toxic_lost"] == 2


def test_orders_through_the_lattice():
    edges = filter_audit.lattice_edges(5)
    assert len(edges) == 80 and sum(orders for _, _, orders in edges) == 120 * 5
    assert sum(orders for state, _, orders in edges if state == 0) == 120
