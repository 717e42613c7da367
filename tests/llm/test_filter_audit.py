import random
import re
from itertools import permutations

from landfall.llm.filter_audit import audit_filters
from tests.llm.corpus import ODD_TEXTS, documents, nothing, words


def failures(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, fails in zip("ABCD", (
        len(found) < 50, 100 * len(set(found)) < 65 * len(found),
        100 * len(re.findall("[A-Z]", text)) > 5 * len(text), re.search("[#$%&*|]", text))) if fails}


def brute_audit(rows, good, toxic):
    """Run the filters one after another in every order; ``rows`` are (id, text, part)."""
    failed = [failures(text or "") | ({"E"} if any(i is not None and j is not None and j < i and (t or "") == (text or "") for j, t, _ in rows) else set())
              for i, text, _ in rows]
    result = {}
    for part in {p or "" for _, _, p in rows}:
        docs = [(f, i in good, i in toxic) for f, (i, _, p) in zip(failed, rows) if (p or "") == part]
        shares = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                fail = sum(name in d[0] for d in docs)
                before = fail - len(gone)
                shares[name] += len(gone)
                result[part, "".join(order), step] = [len(left), len(gone), before, sum(d[0] == {name} for d in docs),
                                                      sum(d[1] for d in gone), sum(d[2] for d in gone)]
        for (p, order, step), row in result.items():
            if p == part:
                row.append(shares[order[step - 1]])
    return result


def test_every_order_matches_running_the_filters(spark):
    rng = random.Random(1)
    vocabulary = [f"{a}{b}" for a in "bcdfghklmnprst" for b in ("a", "en", "is", "o", "ura")]
    fine = lambda: " ".join(rng.sample(vocabulary, 60))
    texts = [*ODD_TEXTS, *(fine() for _ in range(20)), *(words(rng, 80) for _ in range(10)), fine().upper(), "\v".join([fine()] * 2) + " $"]
    texts += texts[:30:3] + [fine()] * 3 + texts[-4:]
    docs = documents(spark, texts)
    extra = [(None, texts[20], "en", None, 1, "x", 1), (4, "again", "en", None, 1, "x", 1), (4, "again", "en", "src1", 1, "x", 1)]
    docs = docs.union(spark.createDataFrame(extra, docs.schema))
    labels = spark.createDataFrame([(k, k % 2, int(k % 5 == 0)) for k in range(0, 60, 3)] + [(7, None, None), (999, 1, 1)], "doc_id long, quality int, toxic int")
    marked = labels.collect()
    want = brute_audit([(r.doc_id, r.text, r.source) for r in docs.collect()],
                       {r.doc_id for r in marked if r.quality == 1}, {r.doc_id for r in marked if r.toxic == 1})
    rows = audit_filters(docs, labels).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in rows} == want and len(rows) == len(want) == 4 * 600


def test_no_documents(spark):
    assert audit_filters(nothing(spark), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
