"""Phrase mining, clustering and piece encoding against plain versions, on small made-up rows with odd ones."""

import hashlib
import math
import os
import random
import re
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from coursepulse.llm import centroids, phrases, pieces, queries

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SQL = Path(phrases.__file__).with_name("strongest_phrases.sql").read_text()


def _texts():
    """Made-up texts of few words, so that many runs repeat; with odd white space, signs and empty ones."""
    rng = random.Random(5)
    words = ["new", "York", "city", "the", "THE", "a", "Ünï", "ÜNÏ", "\x1cx", "b c", "1"]
    ends = [" ", " ", " ", "\t", "  ", ". ", ",", "\n", "!?", "\r\n"]
    texts = ["".join(w + rng.choice(ends) for w in rng.choices(words, [9, 8, 7, 9, 5, 3, 1, 1, 1, 1, 1], k=rng.randint(1, 60)))
             for _ in range(150)]
    return texts + [None, "", " \t", ".", "one"] + ["same words again and again"] * 30


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "en", "de", "und"][i % 4], "x", 7) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string, count int").repartition(4)


def _plain_collocations(rows, best):
    """The definition, with dictionaries."""
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for n in (1, 2, 3):
                counts.update((lang, *words[i:i + n]) for i in range(len(words) - n + 1))
    kept = {}
    for (lang, *p), a in counts.items():
        if len(p) > 1 and a >= 10:
            covered = any(len(q) > len(p) and other == lang and 100 * b >= 50 * a
                          and any(q[i:i + len(p)] == p for i in range(len(q))) for (other, *q), b in counts.items() if b >= 10)
            if not covered:
                cuts = [(1_000_000 * a * a // (counts[lang, *p[:k]] * counts[lang, *p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                kept.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), counts[lang, *p[:k]], counts[lang, *p[k:]]))
    return {(lang, i + 1, p.decode(), -a, l, r, total[lang], -score)
            for lang, found in kept.items() for i, (score, a, p, l, r) in enumerate(sorted(found)[:best])}


@pytest.mark.parametrize("best", [5, 2000])
def test_collocations(docs, best, monkeypatch):
    # few words and bytes at a time, so that counts come from many lists and buckets
    monkeypatch.setattr(phrases, "HELD_WORDS", 500)
    monkeypatch.setattr(phrases, "BUCKET_BYTES", 3000)
    want = _plain_collocations([(r["lang"], r["text"]) for r in docs.collect()], best)
    got = [tuple(r) for r in phrases.collocations(docs, best=best).collect()]
    assert len(got) == len(set(got)) == len(want) > 10 and set(got) == want
    assert phrases.collocations(docs.limit(0)).count() == 0
    assert phrases.phrase_counts(docs.filter("text = ''")).collect() == [("und", "", 0, 0)]


def test_strongest_phrases_match_their_statement(spark, data_dir):
    path = data_dir / "odd"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}/documents.parquet')")
    want = con.execute(SQL).fetchall()
    assert want and sorted(map(tuple, queries.strongest_phrases(spark, str(path)).collect())) == sorted(want)


@pytest.mark.parametrize("k,width,reach", [(1, 3, 9), (5, 2, 4), (16, 64, 60), (40, 3, 50)])
def test_nearest_centroid_is_that_of_all(k, width, reach):
    rng = np.random.default_rng(k)
    vectors, found = rng.integers(-reach, reach, (700, width)), rng.integers(-reach, reach, (k, width))
    found[-1] = found[0]
    distance = ((vectors[:, None] - found[None]) ** 2).sum(axis=2)
    number, best = centroids.nearest_centroids(vectors, found)
    assert (number == distance.argmin(axis=1)).all() and (best == distance.min(axis=1)).all()


def test_clusters(spark):
    rng = random.Random(2)
    # made-up vectors in two groups, with repeated rows, a null id, wrong widths and missing components
    rows = [(i, [rng.gauss(i % 2 * 3, 1) for _ in range(4)]) for i in range(90)]
    rows += rows[:3] + [(None, [0.0, 1.0, -1.0, 0.5])]
    odd = [(900, None), (901, [1.0] * 3), (902, [1.0, None, 1.0, 1.0]), (903, [math.nan] * 4), (904, [math.inf, 0.0, 0.0, 0.0]), (905, [])]
    df = spark.createDataFrame([(i, v, 1, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, cluster int, lot string")
    found, last = centroids.clustered(df.repartition(5), clusters=6, rounds=3, width=4)
    x = [(i, [math.floor(64 * c) for c in v]) for i, v in rows]
    order = sorted(x, key=lambda r: (hashlib.sha256((f"1:{r[0]}" if r[0] is not None else "1").encode()).hexdigest(), r[1]))
    want = [v for _, v in order[:6]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(want))

    for _ in range(3):
        groups = {}
        for _, v in x:
            groups.setdefault(nearest(v)[1], []).append(v)
        want = [[sum(c) // len(groups[k]) for c in zip(*groups[k])] if k in groups else c for k, c in enumerate(want)]
    assert last == want
    assert Counter(map(tuple, found.collect())) == Counter((i, nearest(v)[1], nearest(v)[0]) for i, v in x)
    spread = centroids.with_inertia(found).select("cluster", "cluster_inertia", "inertia", centroids.centroid_digest(last)).distinct().collect()
    assert sum(r[1] for r in spread) == spread[0][2] == sum(nearest(v)[0] for _, v in x)
    assert {r[0]: r[3] for r in spread} == {
        k: hashlib.sha256(",".join(map(str, want[k])).encode()).hexdigest() for k in {nearest(v)[1] for _, v in x}}
    nothing, none = centroids.clustered(df.filter("vec_id >= 900"), width=4)
    assert none == [] and centroids.with_inertia(nothing).withColumn("digest", centroids.centroid_digest(none)).count() == 0


def test_few_vectors_and_large_components(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [5.0, 5.0])], "vec_id long, embedding array<double>")
    rows, found = centroids.clustered(df, width=2)
    assert len(found) == 2 and [r["distance"] for r in rows.collect()] == [0, 0]
    with pytest.raises(Exception, match="do not fit into 64 bits"):
        centroids.clustered(df.select("vec_id", F.transform("embedding", lambda x: x * 1e12).alias("embedding")), width=2)


def test_pieces_are_those_of_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    rng = random.Random(3)
    parts = [" ", "  ", "▁", "\n", "\t", "a", "e", "th", "on", "é", "中", "文", "😀", "<s>", "<0x0A>", "1", "23", "!!", "...", "\x00",
             "ﬁ", "́", "א", "한국", "</s>", "\r\n", "the", "​", "🤷‍♀️"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(2000)]
    texts += [None, "", *(" " * k for k in range(40)), *("a" * k for k in range(100)), "the thing in there " * 20_000, "ab" * 50_000]
    model = SentencePieceProcessor(model_file=MODEL)
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(4)
    rows = df.select("doc_id", pieces.encode("text", MODEL).alias("ids")).withColumn("text", pieces.decode("ids", MODEL)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = model.encode(texts[r["doc_id"]] or "")
        assert r["ids"] == want and r["text"] == model.decode(want)
    assert df.limit(0).select(pieces.encode("text", MODEL)).count() == 0


def test_encoded_documents(spark, data_dir):
    from sentencepiece import SentencePieceProcessor

    path, model = str(data_dir / "odd"), SentencePieceProcessor(model_file=MODEL)
    want = []
    for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect():
        ids = model.encode(r["text"] or "")
        want.append((r["doc_id"], len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                     hashlib.sha256(model.decode(ids).encode()).hexdigest()))
    assert Counter(map(tuple, queries.encoded_documents(spark, path).collect())) == Counter(want)


def test_clustered_embeddings_have_their_columns(spark, data_dir):
    rows = queries.clustered_embeddings(spark, str(data_dir / "odd"))
    assert rows.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    sums = rows.groupBy("cluster", "cluster_inertia").agg(F.sum("distance").alias("d")).collect()
    assert all(r["cluster_inertia"] == r["d"] for r in sums)
