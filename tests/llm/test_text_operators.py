"""The text operators against brute force on small rows. All texts, keys and labels here are made up."""

import hashlib
import os
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonecast.llm import fingerprints, language_id, mixing, near_duplicates, neighbours, packing, repeated_passages, secrets, sharding, toxicity

#: Columns whose names the operators use for results or within.
SCHEMA = "doc_id long, text string, lang string, source string, size string, score string, shard string, id string, mark string, " + ", ".join(
    f"{c} string" for c in ("kept", "row", "text_", "_kept", "_id", "_size", "_key", "_row", "_secrets", "copy"))
WORDS = "river stone cloud paper garden window silver candle forest market winter bridge".split()


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", ",", ".", "\n"]) for _ in range(words))


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, *["x"] * 15) for i, t, lang, source in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd_rows():
    """Nulls, empty and very long texts, repeated texts and rows."""
    long = prose(1, 30_000)
    rows = [(1, None, None, None), (2, "", "en", "a"), (3, " \t\n", "en", "a"), (4, long, "en", "a"), (5, long, None, "b"), (6, "é漢字 ß", "fr", "b")]
    rows += [(10 + i, prose(i % 7, 40 + i % 7), "en", "a" if i % 3 else None) for i in range(30)]
    return [*rows, rows[-1]]


@pytest.fixture(scope="module")
def docs(spark, odd_rows):
    return table(spark, odd_rows).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return table(spark, [])


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_languages_of_new_texts(spark):
    def text(letters, seed):
        pick = random.Random(seed)
        return " ".join("".join(pick.choice(letters) for _ in range(5)) for _ in range(40))
    known = [(i, text("abcdefgh" if i % 2 else "efghijkl", i), "one" if i % 2 else "two", "s") for i in range(40)]
    model = language_id.fit(table(spark, [*known, (98, None, "one", "s"), (99, "abc", None, "s")]))
    asked = table(spark, [(1, text("ABCDEFGH", 100), None, None), (2, text("efghijkl", 101), None, None), (3, None, None, None), (4, "12 !?", None, None)])
    found = {r.doc_id: r for r in language_id.predict(asked, model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["one", "two", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_languages_without_examples(docs, empty):
    model = language_id.fit(empty)
    assert {r.lang_pred for r in language_id.predict(docs, model).collect()} == {"und"}
    assert language_id.predict(empty, model).count() == 0


def test_toxicity_of_new_texts(spark):
    rude = {i for i in range(0, 400, 4)}
    rows = [(i, prose(i, 30) + (" grobian" if i in rude else ""), None, None) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i in rude)) for i in range(300)] + [(1, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit(table(spark, rows), labels, settings=toxicity.Settings(l1=2.0))
    assert len(model.slots) < 200  # sparse
    asked = table(spark, [*rows, (900, None, None, None), (901, "", None, None)])
    found = {r.doc_id: r.score for r in asked.select("doc_id", toxicity.score(F.col("text"), model).alias("score")).collect()}
    assert all((found[i] >= 0.5) == (i in rude) for i in range(300, 400))
    assert found[900] == found[901] < 0.5


def test_toxicity_without_examples(docs, empty, spark):
    model = toxicity.fit(empty, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.score for r in docs.select(toxicity.score(F.col("text"), model).alias("score")).collect()} == {0.5}


def test_secrets_match_a_plain_search(spark):
    key = "AKIA" + "Q7" * 8  # made-up credentials throughout
    texts = [None, "", f"é {key} and password = 'hunter22x'", "token:abc secret=token:abcdefgh", "0123456789abcdef" * 2 + "api_key=" + "Zz9" * 9,
             "PassWord: x1y2z3 " * 700, "deadbeef" * 4 + " AKIASHORT", "see aB3dE5gH7jK9mN1pQ2rS4tU6vW8 there", "example_aB3dE5gH7jK9mN1pQ2rS4tU6vW8"]
    rows = secrets.scan(table(spark, [(i, t, None, None) for i, t in enumerate(texts)])).collect()
    for row in rows:
        text, expected = texts[row.doc_id] or "", []
        for rank, form in enumerate(secrets.FORMS):
            expected += [(m.start(), rank, m.end(), form.kind) for m in re.finditer(form.pattern, text, re.ASCII) if len(m[form.group]) >= form.least]
        assert [tuple(s) for s in row.secrets if s.rank < len(secrets.FORMS)] == sorted(expected)
    added = {r.doc_id: {s.kind for s in r.secrets if s.rank >= len(secrets.FORMS)} for r in rows}
    assert added[7] == {"random_base64"} and not added[8]


def test_entropy_windows_match_direct_counts(spark):
    pick = random.Random(3)
    strings = ["".join(pick.choice("ab1" if i % 100 < 50 else "abcdefghijklmnopqrstuvwxyz0123456789") for i in range(n)) for n in (24, 90, 600, 1500)]
    found = spark.createDataFrame([(s,) for s in strings], "s string").select("s", secrets._random_stretch(F.col("s"), 3.9).alias("at")).collect()
    for row in found:
        hot = []
        for i in range(len(row.s) - secrets.WINDOW + 1):
            counts = np.unique(list(row.s[i: i + secrets.WINDOW]), return_counts=True)[1] / secrets.WINDOW
            if -(counts * np.log2(counts)).sum() >= 3.9 - 1e-9:
                hot.append(i)
        assert (row["at"].start, row["at"].end) == ((hot[0], hot[-1] + secrets.WINDOW) if hot else (None, None))


def test_random_tokens_of_every_alphabet_are_found(spark):
    lower, upper, digits = string.ascii_lowercase, string.ascii_uppercase, string.digits
    alphabets = {"hex": digits + "ABCDEF", "base32": upper + "234567", "lower": lower + digits, "upper": upper + digits,
                 "base62": lower + upper + digits, "base64": lower + upper + digits + "-_"}
    pick = random.Random(11)
    rows = [(name, size, "Bearer " + "".join(pick.choice(letters) for _ in range(size)))  # made-up tokens
            for name, letters in alphabets.items() for size in (24, 32, 40) for _ in range(200)]
    tokens = spark.createDataFrame(rows, "alphabet string, length int, text string")
    found = tokens.groupBy("alphabet", "length").agg(F.avg((F.size(secrets.find(F.col("text"))) > 0).cast("int")).alias("share")).collect()
    assert len(found) == 18 and [r for r in found if r.share < 0.95] == []


def test_names_and_paths_are_not_random(spark):
    texts = ["/docs/2021/how-to-bake-a-chocolate-cake-at-home", "com/wiki/List_of_Presidents_of_France_2020", "MAX_RETRY_COUNT_FOR_HTTP2_REQUESTS", "=" * 40 + "a1"]
    assert [r.secrets for r in secrets.scan(table(spark, [(i, t, None, None) for i, t in enumerate(texts)])).collect()] == [[]] * len(texts)


def test_allowed_parts_do_not_hide_a_secret(spark):
    pick = random.Random(4)
    token = "".join(pick.choice(string.ascii_letters + string.digits) for _ in range(40))
    key = "b3BlbnNzaC1rZXktdjEAAAAABG5vbmUAAAAEbm9uZQAAAAAAAAABAAAAMwAAAAtz" + "/".join([token] * 3)  # a made-up private key
    texts = [f"key {key} end", f"see example/{token} end", f"see 12345678+{token} end", f"see {token}/placeholder end", "see example/12345678/changeme/a1 end"]
    rows = secrets.redact(table(spark, [(i, t, None, None) for i, t in enumerate(texts)])).collect()
    left = {r.doc_id: r.text for r in rows}
    assert left[0] == "key [SECRET] end" and left[4] == texts[4]
    assert all("[SECRET]" in left[i] and token not in left[i] for i in (1, 2, 3))


def test_redaction_leaves_no_end_of_a_token(spark):
    pick = random.Random(6)
    tokens = ["".join(pick.choice(string.ascii_lowercase + string.digits) for _ in range(40)) for _ in range(50)]  # made up
    rows = secrets.redact(table(spark, [(i, f"Bearer {t} ok", None, None) for i, t in enumerate([*tokens, "aaa111" + tokens[0] + "aaa111"])])).collect()
    assert {r.text for r in rows} == {"Bearer [SECRET] ok"}


def test_redaction_joins_overlapping_secrets(spark):
    text = "start password=" + "0123456789abcdef" * 2 + " end"
    rows = secrets.redact(table(spark, [(1, text, None, None), (2, "plain é", None, None), (3, None, None, None)])).collect()
    assert {r.doc_id: r.text for r in rows} == {1: "start [SECRET] end", 2: "plain é", 3: None}


@pytest.mark.parametrize("share", [1, 3])
def test_nearest_match_brute_force(spark, share):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((600, 16)).astype("float32")
    vectors[: 600 // share // 2] = vectors[0]  # a large group of copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] * 16), (1080, [1.0])]
    df = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>")
    found = neighbours.nearest(df, df.where("vec_id % 20 = 0"), k=5).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.vec_id)
    exact, hits = vectors.astype("float64"), 0
    for q in range(0, 600, 20):
        score = (exact * exact[q]).sum(axis=1)
        score[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(600), -score))[:5]) & set(got[q]))
    assert hits >= 0.9 * 150 and set(got) <= set(range(0, 600, 20)) | {1080}
    assert neighbours.nearest(df.where("false"), df.where("false")).count() == 0


def test_fingerprints_add_up(spark):
    a, b = prose(1, 60), prose(2, 50)
    rows = spark.createDataFrame([(1, a), (2, b), (3, a + "\n" + b), (4, b + "\n" + a), (5, a), (6, None), (7, "")], "k int, text string")
    found = fingerprints.fingerprint(rows, ["k"])
    one, two, both = (found.where(f"k = {k}").select(F.col("fingerprint").alias(f"f{k}")) for k in (1, 2, 3))
    sums = one.crossJoin(two).crossJoin(both).select(
        (fingerprints.text_of(fingerprints.combined(F.col("f1"), F.col("f2"))) == fingerprints.text_of(F.col("f3"))).alias("joined"),
        (fingerprints.text_of(fingerprints.combined(F.col("f3"), F.col("f2"), -1)) == fingerprints.text_of(F.col("f1"))).alias("taken"))
    assert tuple(sums.first()) == (True, True)
    text = {r.k: r.t for r in found.select("k", fingerprints.text_of(F.col("fingerprint")).alias("t")).collect()}
    assert text[3] == text[4] and text[1] == text[5] and text[6] == text[7] and len({text[1], text[2], text[3], text[6]}) == 4


def test_edited_texts_follow_the_id_order(docs, odd_rows, empty, monkeypatch):
    monkeypatch.setattr(fingerprints, "STRETCH", 5)
    rows = sorted((i, t or "") for i, t, *_ in odd_rows)
    expected = []
    for k, (i, text) in enumerate(rows):
        following, half = rows[(k + 1) % len(rows)][1], len(text) // 2
        expected.append((i, len(text), hashlib.sha256((text[: len(text) - half] + following[:half]).encode()).hexdigest()))
    found = fingerprints.compare_with_edit(docs).select("doc_id", "n_chars", "edited_sha256").collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert fingerprints.compare_with_edit(empty).count() == 0


def test_near_duplicate_groups_match_brute_force(docs, odd_rows, empty):
    import xxhash
    rows = near_duplicates.near_duplicate_groups(docs, 3, 2).collect()
    assert len(rows) == len(odd_rows)
    texts = {i: t or "" for i, t, *_ in odd_rows}
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id].lower())
        grams = [" ".join(words[k: k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        assert r.fingerprint % 2**64 == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {r.doc_id: r.doc_id for r in rows}
    for _ in rows:
        for r in rows:
            group[r.doc_id] = min(group[s.doc_id] for s in rows if ((r.fingerprint ^ s.fingerprint) % 2**64).bit_count() <= 2)
    assert {r.doc_id: r.component_id for r in rows} == group
    kept = near_duplicates.without_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values())) and kept.columns == docs.columns
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_one_row_of_each_group_stays_without_unique_ids(spark):
    texts = {(None, prose(1, 60)): 2, (None, prose(2, 60)): 1, (None, prose(3, 60)): 1, (7, prose(4, 60)): 2, (7, prose(5, 60)): 1, (8, prose(3, 60)): 1}
    docs = table(spark, [(i, t, None, None) for (i, t), n in texts.items() for _ in range(n)]).repartition(3)
    kept = near_duplicates.without_near_duplicates(docs)
    found = sorted(((r.doc_id or 0, r.text) for r in kept.collect()))
    assert found == sorted((i or 0, t) for i, t in texts if (i, t) != (None, prose(3, 60))) and kept.columns == docs.columns


def test_tiles_find_all_links():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 300, "uint64")
    own, guests = base[:200], np.concatenate([base[200:], base[:50] ^ np.uint64(5), base[:50] ^ np.uint64(7 << 40)])
    a, b = near_duplicates.tile_links(own, guests, 2)
    assert {tuple(sorted(x)) for x in zip(a.tolist(), b.tolist(), strict=True)} == {tuple(sorted((int(x), int(x) ^ 5))) for x in base[:50]}


@pytest.mark.parametrize("strings", [1 << 18, 10])
def test_repeated_passages_match_brute_force(spark, odd_rows, empty, monkeypatch, strings):
    monkeypatch.setattr(repeated_passages, "STRINGS", strings)
    shared = [prose(50 + i, 25) for i in range(4)]
    rows = {i: t for i, t, *_ in odd_rows}
    rows |= {100 + i: prose(200 + i, 20) + shared[i % 4][i % 5:] + "é" * (i % 3 * 30) + shared[(i + 1) % 4] for i in range(24)}
    rows[4], rows[5] = (rows[4][:3000],) * 2
    found = repeated_passages.remove_repeated(table(spark, [(i, t, None, None) for i, t in rows.items()]).repartition(4))
    found, seen = {r.doc_id: r for r in found.collect()}, {}
    assert set(found) == set(rows)
    for i in sorted(rows):
        text = (rows[i] or "").encode()
        gone = np.zeros(len(text) + 2, bool)
        for at in range(len(text) - 49):
            if seen.setdefault(text[at: at + 50], i) < i:
                gone[at + 1: at + 51] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
        kept = bytes(np.frombuffer(text, "uint8")[~gone[1:-1]])
        assert (found[i].n_bytes, found[i].removed, bytes(found[i].kept)) == (len(text), edges, kept)
    assert repeated_passages.remove_repeated(empty).count() == 0


def test_texts_without_repeats_stay_whole(spark):
    texts = {1: prose(1, 60), 2: prose(2, 60), 3: "short"}
    rows = repeated_passages.remove_repeated(table(spark, [(i, t, None, None) for i, t in texts.items()])).collect()
    assert {r.doc_id: (bytes(r.kept).decode(), r.removed) for r in rows} == {i: (t, []) for i, t in texts.items()}


def test_texts_are_hashed_only_where_ids_repeat(spark):
    rows = [(1, prose(1, 60)), (2, prose(1, 60)), (2, prose(2, 60)), (2, prose(2, 60) + "x")]
    for some, hashed in ((rows[:2], False), (rows, True)):
        found = repeated_passages.remove_repeated(table(spark, [(i, t, None, None) for i, t in some]))
        assert ("xxhash64(" in found._jdf.queryExecution().optimizedPlan().toString()) == hashed
        assert sorted(bytes(r.kept).decode() for r in found.collect()) == sorted(["" if r == rows[1] else r[1] for r in some])


def test_known_repeats_spread_as_ranges_grow():
    texts = [(64 * i, 5, 0, prose(1, 20).encode()) for i in range(2000)]
    few, many = (repeated_passages.suffixes(texts, np.arange(n, dtype="uint64")).to_pandas() for n in (10, 999))
    few, many = (rows[rows["range"] < 0].groupby("range").size() for rows in (few, many))
    assert few.sum() == many.sum() == 1999 and len(few) > 50 and len(many) > 800 and many.max() < 12


def test_long_texts_are_searched_in_parts(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(repeated_passages, "CHUNK", 100)
    text = prose(9, 90).encode()
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([2]), pa.array([text])], ["id", "mark", "text"])
    starts = [at + k for chunk in repeated_passages._chunks([batch]) for _, _, at, part in chunk for k in range(len(part) - 49)]
    assert starts == list(range(len(text) - 49))


def test_packing_round_trip(docs, odd_rows, empty, vocabulary):
    from tokenizers import Tokenizer
    rows = packing.pack(docs, vocabulary, capacity=64).collect()
    tokenizer, texts = Tokenizer.from_file(vocabulary), {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        texts.setdefault(r.doc_id, {})[r.piece] = np.frombuffer(r.ids, "<u4").tolist()
        assert r.length == len(r.ids) // 4 <= 64 and r.start == 64 * r.piece
    for i, text, *_ in odd_rows:
        assert sum(texts[i].values(), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    filled = {}
    for r in rows:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in filled.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.pack(empty, vocabulary).count() == 0


def test_words_have_the_ids_of_whole_texts(vocabulary):
    with open(vocabulary, encoding="utf-8") as f:
        words = packing.WordTokenizer(f.read())
    for text in ["It's WE'LL can't o'clock, x''s", "a\x1cb c\x85d e", "<|endoftext|>A <|ENDOFTEXT|> b<|startoftext|>", "Å İİ ΣΑΣ ½ ⅷ", "日本語。word!? a,b1c...", ""]:
        ids = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.ids(text.encode()), "<u4").tolist() == ids


def test_accented_words_are_encoded_without_normalising(vocabulary, monkeypatch):
    """Words of Latin letters go straight to the vocabulary, and words met again are not encoded again."""
    with open(vocabulary, encoding="utf-8") as f:
        words = packing.WordTokenizer(f.read())
    texts = ["Garçon, déjà été; Straße? über1 ÿ", "<|endoftext|> fooB Été naïveTé."]
    expected = [words.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(words.ids(t.encode()), "<u4").tolist() for t in texts] == expected
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 2)
    assert [np.frombuffer(words.ids(t.encode()), "<u4").tolist() for t in texts * 3] == expected * 3
    whole = []
    monkeypatch.setattr(words.known, "encode", lambda word, **options: whole.append(word) or words.tokenizer.encode(word, **options))
    words.ids("çà et là, où l'été señor größer!".encode())
    assert {w for w in whole if w[0].isalpha()} == {"l'été"}


def test_best_fit_takes_the_tightest_sequence():
    pick = np.random.default_rng(2).integers(1, 33, 400)
    sequence, offset = packing.best_fit_decreasing(pick, 32)
    room, expected = [], []
    for length in sorted(pick.tolist(), reverse=True):
        fits = [i for i, r in enumerate(room) if r >= length]
        best = min(fits, key=lambda i: room[i]) if fits else len(room)
        room += [32] if not fits else []
        room[best] -= length
        expected.append(room[best])
    assert sequence.max() + 1 == len(room) and (offset + pick <= 32).all()


def test_mix_meets_targets(spark, empty):
    rows = [(i, prose(i, 5 + i % 60), None, ["a", "b", "c", None][min(i % 7, 3)]) for i in range(3000)]
    mixed = mixing.mix(table(spark, rows).repartition(5))
    found = mixed.groupBy("source").agg(F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken"), F.max("copies").alias("most")).collect()
    assert all(abs(r.taken - r.target) <= 0.01 * r.target and r.most <= 2 and r.target <= 2 * r.size for r in found)
    assert sum(r.target for r in found) == pytest.approx(1.5 * sum(r["size"] for r in found))
    assert sorted(map(tuple, mixed.select("doc_id", "copies").collect())) == sorted(map(tuple, mixing.mix(table(spark, rows[::-1])).select("doc_id", "copies").collect()))
    assert mixing.emit(mixed).count() == sum(r.copies for r in mixed.select("copies").collect())
    assert mixing.mix(empty).count() == 0


def test_targets_reshare_what_full_sources_leave():
    assert mixing.source_targets([10, 100, 100], [5, 2, 1], 150, 2) == pytest.approx([20, 130 * 2 / 3, 130 / 3])
    assert mixing.source_targets([0, 10], [5, 2], 15, 2) == pytest.approx([0, 15])


def test_shards_are_even_and_keep_small_groups_whole(spark, empty):
    rows = [(i, "copy " * 12 if i % 3 == 0 else prose(i // 2, 12), None, None) for i in range(6000)] + [(9000, None, None, None)]
    found = sharding.shard(table(spark, rows), 8).select("doc_id", "text", "size", "shard", "slot").toPandas()
    assert len(found) == len(rows) and set(found["shard"]) == set(range(8))
    sizes = found.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 0.02 * sizes.mean()
    for _, slots in found.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    small = found[found.text != "copy " * 12].groupby("text")["shard"].nunique()
    assert small.max() == 1
    assert sharding.shard(empty, 4).count() == 0


def test_other_columns_stay(docs):
    for result in (mixing.mix(docs), mixing.emit(mixing.mix(docs)), sharding.shard(docs, 3)):
        assert set(docs.columns) - {"size", "shard"} <= set(result.columns) and {r["_id"] for r in result.collect()} == {"x"}
    assert secrets.redact(docs).columns == near_duplicates.without_near_duplicates(docs).columns == docs.columns


def test_odd_rows_pass_mixing_sharding_and_redaction(docs, odd_rows):
    assert mixing.mix(docs).count() == sharding.shard(docs, 3).count() == secrets.redact(docs).count() == len(odd_rows)
