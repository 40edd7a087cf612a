import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tessera.llm import jobs, ranking, spelling
from tessera.llm.secrets import RULES, Rule, find_secrets


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    cut = {long[:i] + long[i + 1 :] for i in range(len(long))}
    return short in cut if len(short) < len(long) else any(a[:i] + a[i + 1 :] == b[:i] + b[i + 1 :] for i in range(len(a)))


def variants(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}
    roots = {}
    for w in counts:
        roots[w] = w
        while roots[w] in form:
            roots[w] = form[roots[w]]
    return sorted((w, form.get(w), roots[w], n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items())


def test_spelling_variants_equal_brute_force(spark):
    draw = random.Random(4)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(1, 7))): 10 ** draw.randint(0, 4) for _ in range(250)}
    table = spark.createDataFrame(list(words.items()), "word string, n long").withColumn("size", F.lit("x"))
    assert sorted(map(tuple, spelling.group_variants(table).collect())) == variants(words)
    best = {w: (near, form) for w, form, _, _, near, _ in variants(words)}
    in_parts = {r["word"]: r["n_near"] for r in spelling.near_words(table, list_part=5).collect()}
    assert in_parts == {w: near for w, (near, _) in best.items() if near}


def test_spelling_variants_of_texts(spark, odd_docs):
    texts = ["Government governmint, GOVERNMENT!"] * 20 + ["governmint Éclairage Éclairage éclairage", "long" * 9000, None, ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r["word"]: (r["form"], r["n"]) for r in spelling.spelling_variants(docs.union(docs.where("text like 'Gov%'"))).collect()}
    assert got == {"government": (None, 80), "governmint": (None, 41), "Éclairage": (None, 2)}
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
    assert spelling.spelling_variants(odd_docs).count() == 0


# The credentials below are made up for the test.
PIECES = ["password", "Secret", "api_key", "\"", " ", ":", "=", "ab", "AKIA", "0123456789", "deadbeef", "é", "\n", "A1B2C3D4", "ghp_", "abcdefghijk", "-", "xoxb"]


def test_secrets_equal_plain_expressions(spark):
    draw = random.Random(7)
    texts = ["".join(draw.choice(PIECES) for _ in range(draw.randrange(60))) for _ in range(3000)] + [None, "", "ab" * 40_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("kind", F.lit(1))
    expected = {}
    for i, text in enumerate(texts):
        found = []
        for order, rule in enumerate(RULES):
            for m in re.finditer(rule.pattern.decode(), text or "", re.ASCII | (re.IGNORECASE if rule.either_case else 0)):
                if len(m[rule.group].encode()) >= rule.shortest:
                    found.append((m.start(), order, rule.kind, m.end()))
        expected[i] = [(kind, start, end) for start, _, kind, end in sorted(found)]
    got = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in find_secrets(docs).collect()}
    assert got == expected and sum(map(len, got.values())) > 500


def test_own_secret_rules_and_odd_rows(spark, odd_docs):
    rules = (Rule("badge", rb"B(-|\x2b)?[0-9]{3,}(x|yz)*", shortest=5),)
    docs = spark.createDataFrame([(None, "ÉB-1234yzx B12 B+123"), (None, "B12345x")], "doc_id long, text string")
    got = sorted([tuple(s) for s in r["secrets"]] for r in find_secrets(docs, rules).collect())
    assert got == [[("badge", 0, 7)], [("badge", 1, 10), ("badge", 15, 20)]]
    assert find_secrets(odd_docs).where(F.size("secrets") == 0).count() == odd_docs.count()
    assert find_secrets(odd_docs.limit(0)).count() == 0


def test_secret_job_columns(spark, sf01):
    got = jobs.secret_spans(spark, sf01)
    assert got.columns == ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    total = got.agg(F.sum("n_assign"), F.sum("n_hex"), F.count("*")).first()
    assert min(total) > 0


def ranked(docs, queries):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x7f" else c for c in text or ""))

    bags = [(i, Counter(words(t))) for i, t in docs]
    n, total = sum(1 for _, b in bags if b), sum(b.total() for _, b in bags)
    held = Counter(w for _, b in bags for w in b)
    out = []
    for item, text in queries:
        scores = []
        for doc, bag in bags:
            m = 25 + 75 * bag.total() * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * bag[w] // (1000 * bag[w] + 8 * m)) for w in words(text)
            )
            scores += [(-score, doc)] if score else []
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10], 1)]
    return sorted(out)


def test_ranked_documents_equal_brute_force(spark, monkeypatch):
    draw = random.Random(2)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "été", "K"]
    docs = [(i, " ".join(draw.choices(vocabulary, weights=range(1, 64), k=draw.choice([0, 3, 30, 400])))) for i in range(600)]
    docs += [(600 + i, docs[5][1]) for i in range(20)] + [(700, None), (701, "!?")]
    queries = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(1, 9)))) for i in range(30)] + [(40, None), (41, "unknown"), (42, "w1 w1 W1")]
    tables = [spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(queries, "item_id long, text string")]
    tables[0] = tables[0].withColumn("item_id", F.lit("x")).repartition(5)
    expected = ranked(docs, queries)
    assert sorted(map(tuple, ranking.rank_documents(*tables).collect())) == expected
    monkeypatch.setattr(ranking, "BLOCK_QUERIES", 7)
    assert sorted(map(tuple, ranking.rank_documents(*tables).collect())) == expected
    assert ranking.rank_documents(tables[0].limit(0), tables[1]).count() == 0
    assert ranking.rank_documents(tables[0], tables[1].limit(0)).count() == 0
