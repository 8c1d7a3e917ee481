"""Corpus operators against plain versions of the same definitions, on small made-up texts with odd rows."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from coursepulse.llm import (exact_dedup, language_model, mixing, neighbours, packing, personal_data, quality, simhash,
                             substrings, warc)
from coursepulse.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, score double, ids string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: passages shared by many, exact and near copies, empty, null and long ones."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(300)] + ["Ünï", "a b", "X"]
    passage = rng.choices(words, k=20)
    texts = [None, "", " \t\n", "one", "two words", " ".join(rng.choices(words, k=9000))]
    texts += ["same text that many rows hold, word for word"] * 40
    for i in range(60):
        own = rng.choices(words, k=rng.randint(1, 90))
        texts.append(rng.choice([" ", "\n"]).join(own[:9] + passage * (i % 3 == 0) + own[9:]))
    texts += [texts[-1] + " end", texts[-1].upper()]
    big = 2 ** 60
    return [(big + i, t, None if i % 11 == 0 else f"s{i % 4}", 0.5, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, rows, empty):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(text or "", []).append(i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()} == want
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_one_row_stays_of_copies_whatever_their_ids(spark):
    # made-up rows: repeated ones, copies without an id, and different texts under one id
    near = " ".join(f"w{i}" for i in range(400))
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "e f g h"), (None, "e f g h"), (2, "i j k l"), (3, "i j k l"), (2, "m n o p"),
            (7, near), (7, near), (8, near.upper()), (None, near.upper()), (8, "q r s t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    exact = corpus_pipeline.drop_exact_copies(spark, docs, "")
    others = [(1, "a b c d"), (2, "m n o p"), (8, "q r s t"), (None, "e f g h")]
    assert Counter(map(tuple, exact.collect())) == Counter([*others, (3, "i j k l"), (7, near), (8, near.upper())])
    assert Counter(map(tuple, corpus_pipeline.drop_near_copies(spark, docs, "").collect())) == Counter([*others, (2, "i j k l"), (7, near)])


def test_word_ids_are_those_of_the_tokenizer():
    from tokenizers import Tokenizer

    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), random.Random(1)
    encode, tokenizer = packing.text_encoder(path, True), Tokenizer.from_file(path)
    letters = "aAbBeEtThHéÉßÿÀ×÷ĳİΣσς.,!?'-_\\[]{}~`^@&()/:;<=>#$%0123\u0301中 nñÑsSdDmMlLrRvV"
    for _ in range(20_000):
        text = "".join(rng.choices(letters, k=rng.randint(1, 12)))
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_is_gapless_and_whole(docs, rows, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path, length=64).cache()
    texts = {}
    for r in pieces.orderBy("doc_id", "start").collect():
        assert r["start"] == len(texts.setdefault(r["doc_id"], b"")) // 4 and len(r["ids"]) == 4 * r["length"]
        texts[r["doc_id"]] += r["ids"]
    for i, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert texts[i] == np.array(ids, "<u4").tobytes()
    sizes = [r["n_ids"] for r in packing.sequences(pieces).orderBy("sequence_id").collect()]
    assert set(sizes[:-1]) == {64} and sum(sizes) == sum(map(len, texts.values())) // 4
    assert packing.pack(empty, path).count() == 0


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(items, linked):
    label = {i: i for i in items}
    changed = True
    while changed:
        changed = False
        for a in items:
            for b in items:
                if label[b] < label[a] and linked(a, b):
                    label[a], changed = label[b], True
    return label


def test_near_duplicates(docs, rows, empty):
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
    label = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    got = simhash.near_duplicates(docs).collect()
    assert {(r[0], int(r[1], 16), r[2]) for r in got} == {(i, prints[i], label[i]) for i in prints}
    assert simhash.near_duplicates(empty).count() == 0


def test_components_of_links_without_nulls(spark):
    # a path, a star, a repeated link and a link to itself
    links = spark.range(30).selectExpr("id as a", "id + 1 as b").union(spark.range(101, 120).selectExpr("id", "100L"))
    got = connected_components(links.union(links.limit(3)).union(spark.range(200, 201).selectExpr("id", "id")))
    assert sorted(map(tuple, got.collect())) == [(i, 0) for i in range(31)] + [(i, 100) for i in range(100, 120)]
    assert connected_components(links.limit(0)).count() == 0


def test_similar_fingerprints_are_all_linked(spark, monkeypatch):
    # small nodes, so that they are divided several times
    monkeypatch.setattr(simhash, "NODE_SIZE", 20)
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(100)}
    for _ in range(300):
        prints.add(rng.choice(sorted(prints)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    prints = sorted(prints)
    table = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)], "fingerprint long, item long")
    links = [tuple(r) for r in simhash.similar_links(table, 2).collect()]
    assert all((prints[a] ^ prints[b]).bit_count() <= 64 for a, b in links)
    found = components(range(len(prints)), lambda a, b, s=set(links) | {(b, a) for a, b in links}: (a, b) in s)
    assert found == components(range(len(prints)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)


def test_repeated_passages(docs, rows, empty):
    size, first = 5, {}
    words = {i: (t or "").encode().split() for i, t, *_ in rows}
    for i in sorted(words):
        for j in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][j:j + size]), i)
    for r in substrings.remove_repeated(docs, size).collect():
        w = words[r["doc_id"]]
        gone = {j + k for j in range(len(w) - size + 1) if first[tuple(w[j:j + size])] < r["doc_id"] for k in range(size)}
        kept = b" ".join(x for j, x in enumerate(w) if j not in gone).decode()
        assert (r["n_words"], r["n_removed"], r["text"]) == (len(w), len(gone), kept)
    assert substrings.remove_repeated(empty).count() == 0


def test_mix_meets_targets(docs, rows, empty):
    got = mixing.mix(docs).collect()
    assert sorted(r["doc_id"] for r in got) == [i for i, *_ in rows]
    total = sum(r["size"] for r in got)
    by_source = {}
    for r in got:
        assert r["taken"] == r["copies"] * r["size"] <= 3 * r["size"]
        by_source.setdefault((r["source_size"], r["target"]), []).append((r["taken"], r["size"]))
    assert math.isclose(sum(t for _, t in by_source), total)
    for (size, target), taken in by_source.items():
        # one very long document can keep a source off its target by half its size
        assert target <= 3 * size and abs(sum(t for t, _ in taken) - target) <= max(5, max(n for _, n in taken) / 2)
    assert sorted(got) == sorted(mixing.mix(docs.repartition(3)).collect())
    assert mixing.mix(empty).count() == 0


def test_budget_is_filled_past_long_documents():
    sizes, counts = np.array([100, 1_000_000]), np.array([100_000, 1])
    assert sizes @ mixing.fit_budget(sizes, counts, 5_500_000, 0) == 5_500_000
    sizes, counts = np.array([7, 90, 150_000, 400_000, 3_000_000]), np.array([9000, 70_000, 5, 3, 2])
    for budget in range(100_000, 14_000_000, 700_001):
        taken = mixing.fit_budget(sizes, counts, budget, 0)
        assert (taken >= 0).all() and (taken <= counts).all() and abs(sizes @ taken - budget) <= 90


def test_document_scores(docs, rows, empty):
    words = {i: (t or "").encode().split() for i, t, *_ in rows}
    counts = Counter(g for w in words.values() for k in (1, 2, 3) for g in zip(*(w[i:] for i in range(k))))
    total = sum(map(len, words.values()))

    def score(w, j):
        for k in range(min(3, j + 1), 1, -1):
            gram = tuple(w[j - k + 1:j + 1])
            if counts[gram] >= 2:
                return math.log(counts[gram] / counts[gram[:-1]]) + math.log(0.4) * (min(3, j + 1) - k)
        return math.log(counts[w[j],] / total) + math.log(0.4) * (min(3, j + 1) - 1)

    for r in language_model.document_scores(docs).collect():
        w = words[r["doc_id"]]
        assert r["n_words"] == len(w) and math.isclose(r["log_score"], sum(score(w, j) for j in range(len(w))), abs_tol=1e-9)
    assert language_model.document_scores(empty).count() == 0


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(8, 16))
    vectors = [(i, [float(x) for x in centres[i % 8] + 0.4 * rng.normal(size=16)]) for i in range(600)]
    vectors += [(1000 + i, vectors[50][1]) for i in range(30)]
    odd = [(2000, None), (2050, [0.0] * 16), (2001, [float("nan")] * 16), (2002, [None] * 16), (None, vectors[0][1])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    ids, unit = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = 0
    queries = [i for i, _ in vectors if i % 50 == 0]
    assert sorted(found) == queries
    for q in queries:
        scores = (unit @ unit[ids == q][0]).round(12)
        scores[ids == q] = -2
        best = ids[np.lexsort((ids, -scores))[:5]]
        assert len(found[q]) == 5
        hits += len(set(best) & set(found[q]))
    assert hits >= 0.9 * 5 * len(queries)
    assert found[50] == [1000, 1001, 1002, 1003, 1004]
    assert neighbours.nearest(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_buckets_hold_the_nearest():
    """The tables alone find neighbours, also far ones in many dimensions."""
    vectors = np.random.default_rng(2).normal(size=(3000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    hashing = neighbours.PStableHash(64, 0)
    own, probed = hashing.buckets(vectors), hashing.buckets(vectors[:100], neighbours.PROBES)
    found = [[(own[j, :, 0, None] == probed[q]).any() for j in np.argsort(-(vectors @ vectors[q]))[1:6]] for q in range(100)]
    assert np.mean(found) >= 0.9


def test_quality_on_held_out_labels(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.1" / "documents.parquet")).select("doc_id", "text")
    labels = spark.read.parquet(str(data_dir / "sf0.1" / "labels.parquet"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    rules = quality.learn_rules(docs, labels.filter(~held))
    scored = quality.quality_scores(docs.join(labels.filter(held), "doc_id"), rules).select("quality", "score").collect()
    assert np.mean([(r["score"] >= 0.3) == r["quality"] for r in scored]) > 0.97
    blank = spark.createDataFrame([(None,), ("",)], "text string")
    assert all(0 <= r["score"] <= 1 for r in quality.quality_scores(blank, rules).collect())
    assert quality.learn_rules(docs, labels.limit(0)).weights == {}


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 300
    pages = [(1, "http://a/ b", long), (2, None, "short"), (3, "u", "short"), (2 ** 60 + 1, "u", long), (5, "u", None), (6, "u", "\r\n\r\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(table, str(tmp_path / "a"))
    got = {r["page_id"]: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    for i, _, html in pages:
        payload, r = (html or "").encode(), got[i]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 2 ** 60 + 1) if i == 1 else ("response", None))
        assert r["payload"] == (None if i == 1 else payload)
    assert [r["page_id"] for r in warc.read_archives(spark, str(tmp_path / "a"), ids=[3]).collect()] == [3]
    warc.write_archives(table.limit(0), str(tmp_path / "b"))
    assert warc.read_archives(spark, str(tmp_path / "b")).count() == 0


def test_large_archives_have_several_bundles(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 2000)
    monkeypatch.setattr(warc, "BUNDLE_BYTES", 5_000)
    pages = [(i % 90, "u", f"{i} " * (i % 400), "x") for i in range(100)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, bundle string").coalesce(1)
    warc.write_archives(table, str(tmp_path / "a"))
    assert len(list((tmp_path / "a").rglob("part-*"))) > 5
    got = sorted((r["page_id"], r["payload"].decode()) for r in warc.read_archives(spark, str(tmp_path / "a")).collect())
    assert got == sorted((i, html) for i, _, html, _ in pages)


def test_surrogates(spark):
    # made-up people, numbers and addresses
    texts = [(1, "Write joe.doe@mail.test or JOE.DOE@mail.test, +1 (743) 555-3824 or 743-555-3824."),
             (2, "Mr. John Smith met Mrs Anna Smith. Г-жа Анна Петрова"), (3, "4111 1111 1111 1111 4111111111111111 10.1.2.3"),
             (4, None), (5, ""), (6, "Nothing here but 12 words, v1.2 and 1234567812345678"), (7, "joe.doe@mail.test")]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r["doc_id"]: r for r in personal_data.pseudonymized(table, "key").collect()}
    assert all(got[i]["text"] == t for i, t in texts if i in (4, 5, 6))
    mails = got[1]["text"].split()
    assert mails[1] == mails[3].rstrip(",") == got[7]["text"] != "joe.doe@mail.test"
    assert mails[5][1:4] + mails[6][:3] == mails[8][:3] + mails[8][4:7]
    names = got[2]["text"].split()
    assert names[2] == names[6].rstrip(".") != "Smith" and names[0] == "Mr." and names[5] != "Anna"
    assert names[1] in personal_data.GIVEN_NAMES["latin", "male"] and names[8] in personal_data.GIVEN_NAMES["cyrillic", "female"]
    cards = got[3]["text"].split()
    assert "".join(cards[:4]) == cards[4] != "4111111111111111"
    many = spark.range(5000).select(F.lit("surname latin").alias("kind"), F.col("id").cast("string").alias("name"))
    assert personal_data.distinct_surrogates(many, "key").select("surrogate").distinct().count() == 5000


def test_names_do_not_run_out(spark):
    # made-up names, more than there are combinations of up to three given names
    names = spark.range(2500).select(F.lit("given cyrillic female").alias("kind"), F.concat(F.lit("имя"), "id").alias("name"))
    got = [r["surrogate"] for r in personal_data.distinct_surrogates(names, "key").collect()]
    assert len(set(got)) == 2500
    longer = spark.range(1, 6).select(personal_data.surrogate(F.lit("surname latin"), F.lit("smith"), "key", F.col("id")).alias("s"))
    assert [len(r["s"]) for r in longer.orderBy(F.length("s")).collect()] == [12, 15, 18, 21, 24]


def surrogates_of(spark, texts):
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, found string, n_replaced int")
    return [r["text"] for r in personal_data.pseudonymized(table, "key").orderBy("doc_id").collect()]


def test_later_mentions_of_names_are_replaced(spark):
    # made-up people
    first, second, alone, mixed = surrogates_of(spark, [
        "Mr John Smith called. Smith said that John is away. Smith's Johnson stays.", "Ask Mr Smith or Mr John Smith.",
        "John and Smith without a form of address", "Smith wrote to Mrs Anna Smith, and Anna to Anna."])
    given, surname = first.split()[1], first.split()[2]
    assert {given, surname}.isdisjoint({"John", "Smith"})
    assert first == f"Mr {given} {surname} called. {surname} said that {given} is away. {surname}'s Johnson stays."
    assert second == f"Ask Mr {surname} or Mr {given} {surname}."
    assert alone == "John and Smith without a form of address"
    anna = mixed.split()[4]
    assert anna != "Anna" and mixed == f"{surname} wrote to Mrs {anna} {surname}, and {anna} to {anna}."


def test_numbers_of_several_countries(spark):
    # made-up numbers; the account numbers are the usual examples, the last of them with a wrong check digit
    number = re.compile(r"[+0-9A-Z(][0-9A-Z ()/-]+[0-9]")
    texts = ["SSN 219-09-9999.", "to DE89 3704 0044 0532 0130 00, or DE89370400440532013000 now", "to GB82WEST12345698765432 now",
             "call +44 20 7946 0958, or 020 7946 0958 or +44 (0)20 7946-0958.", "call +49 30 901820, or 030 901820 or 030/901820.",
             "DE88 3704 0044 0532 0130 00", "2024-01-02 10:20, 0306-4061, 978-0-306-40615-7, 01-02-2024, 000-12-3456 and 0.123 456 789"]
    got = surrogates_of(spark, texts)
    assert got[5:] == texts[5:]
    for old, new in zip(texts[:5], got):
        assert re.sub(r"\d", "0", re.sub("[A-Z]", "A", old)) == re.sub(r"\d", "0", re.sub("[A-Z]", "A", new))
        assert not set(number.findall(old)) & set(number.findall(new))
    for account in re.findall("(?:DE|GB)[0-9A-Z ]+[0-9]", got[1] + got[2]):
        account = account.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
    for text, digits in ((got[1], 20), (got[3], 10), (got[4], 8)):
        assert len({re.sub(r"\D", "", x)[-digits:] for x in re.split(" or ", text)}) == 1


def test_odd_rows_keep_their_surrogates(spark):
    # made-up rows: repeated ones, one without an id, none at all
    table = spark.createDataFrame([(1, "a@b.test"), (1, "a@b.test"), (None, "a@b.test"), (None, None)], "doc_id long, text string")
    got = personal_data.pseudonymized(table, "key").collect()
    assert sorted(str(r["doc_id"]) for r in got) == ["1", "1", "None", "None"]
    assert len({r["text"] for r in got if r["text"]}) == 1
    assert personal_data.pseudonymized(table.limit(0), "key").count() == 0


def test_addresses_and_numbers_do_not_run_out(spark):
    for kind, name in (("address", "1.2.3.4"), ("phone", "7435553824"), ("security", "219099999")):
        late = spark.range(8, 28).select(personal_data.surrogate(F.lit(kind), F.lit(name), "key", F.col("id")).alias("s"))
        assert late.distinct().count() == 20
        assert min(len(r["s"]) for r in late.collect()) > len(name) + 2


def test_checksum_of_token_ids(spark):
    ids = np.array([5, 2], "<u4").tobytes()
    assert spark.createDataFrame([(ids,)], "ids binary").select(F.crc32("ids")).first()[0] == zlib.crc32(ids)
