"""Each text-corpus operator on small rows built here, against plain Python versions of the same job."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsieve.llm import bpe, chat, components, language, lines, near_duplicates, neighbours, packing, token_totals, toxicity, versions

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"en": ["the", "ing", "ou", "th", "er", "and"], "de": ["sch", "ung", "ich", "ein", "ä", "zu"]}


def prose(rng: random.Random, lang: str, words: int) -> str:
    """Made-up sentences from a language's syllables."""
    text = [("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))) for _ in range(words)]
    return " ".join(w + "." * (k % 7 == 6) for k, w in enumerate(text))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None, str | None]]:
    rng = random.Random(3)
    rows = [(i, prose(rng, lang := rng.choice(["en", "de"]), rng.randint(30, 200)), lang) for i in range(120)]
    passage = prose(rng, "en", 90)
    rows += [(200 + i, prose(rng, "en", 40) + ".\n" + passage + ".\n" + prose(rng, "en", 40), "en") for i in range(5)]
    rows += [(300 + i, rows[0][1], rows[0][2]) for i in range(3)] + [(310, rows[1][1] + " end", rows[1][2])]
    return [*rows, (400, None, "en"), (401, "", None), (402, "  \n", "en"), (403, "12 !", "de"), (404, "x" * 5000, None), (405, "a b", "en")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in texts], DOCS).repartition(3)


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def test_version_fingerprints(spark, docs, texts):
    found = {r["doc_id"]: r for r in versions.compare_with_next(docs).collect()}
    order = sorted(texts, reverse=True)
    assert len(found) == len(texts)
    for k, (i, text, _) in enumerate(order):
        text, after = text or "", order[(k + 1) % len(order)][1] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + after[:third]
        assert found[i]["n_chars"] == len(text)
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        own, other = (set(re.findall(versions.PARAGRAPH, t)) for t in (text, edited))
        if len(own ^ other) <= 6:
            assert found[i]["near_edited"] == pytest.approx(len(own & other) / len(own | other) if own | other else 1)
    assert found[0]["fingerprint"] == found[300]["fingerprint"] != found[1]["fingerprint"]
    assert versions.compare_with_next(docs.limit(0)).count() == 0


def test_tables_hold_each_digest_in_three_cells_without_searching_for_it(spark):
    keys = [k * 0x9E3779B97F4A7C1 % (1 << 63) for k in range(1, 31)]
    rows = spark.createDataFrame([(keys, keys[:20] + [5, 6])], "a array<long>, b array<long>")
    width = F.lit(20).cast("long")
    one, other = versions.table(F.col("a"), width), versions.table(F.col("b"), width)
    cells = rows.select(one.alias("cells"))
    # Looking through all digests for every cell would be a filter.
    assert "filter(" not in cells._jdf.queryExecution().logical().toString()
    expected = [[0, 0] for _ in range(60)]
    for key in keys:
        for third in range(3):
            cell = expected[(key >> 21 * third) % 20 + 20 * third]
            cell[0], cell[1] = cell[0] + 1, cell[1] ^ key
    assert [[c.n, c.key] for c in cells.first().cells] == expected
    found = rows.select(versions.peeled(versions._subtract(one, other), width).alias("found")).first().found
    assert {tuple(x) for x in found} == {(k, 1) for k in keys[20:]} | {(5, -1), (6, -1)}


def test_likeness_is_exact_for_long_texts(spark):
    rng = random.Random(4)
    rows = []
    for k in range(150):
        n = rng.choice([20, 60, 100, 400])
        same = rng.choice([0, n // 3, 2 * n // 3])
        a, b = ([rng.getrandbits(63) for _ in range(n)] for _ in range(2))
        rows.append((a, a[:same] + b[same:], same / (2 * n - same)))
    width = F.lit(versions.WIDTH).cast("long")
    pairs = spark.createDataFrame(rows, "a array<long>, b array<long>, share double")
    tables = [versions.table(F.col(c), width) for c in ("a", "b")]
    for r in pairs.select("share", versions.likeness(F.col("a"), F.col("b"), *tables).alias("found")).collect():
        assert r["found"] == pytest.approx(r["share"])


def test_peeling_recovers_what_differs(spark):
    a, b = list(range(100, 140)), list(range(105, 143))
    size = F.lit(16).cast("long")
    row = spark.createDataFrame([(a, b)], "a array<long>, b array<long>")
    found = row.select(versions.peeled(F.zip_with(versions.table(F.col("a"), size), versions.table(F.col("b"), size), versions._less), size)).first()[0]
    assert {(x["key"], x["n"]) for x in found} == {(x, 1) for x in range(100, 105)} | {(x, -1) for x in range(140, 143)}


def test_language(docs, texts):
    model = language.fit(docs.where("doc_id % 2 = 0"))
    found = {r["doc_id"]: r for r in language.identify(docs.withColumn("score", F.lit("clash")), model).collect()}
    held = [(i, lang) for i, t, lang in texts if i < 120 and i % 2]
    assert sum(found[i]["lang_pred"] == lang for i, lang in held) / len(held) >= 0.95
    for i in (400, 401, 402, 403):
        assert (found[i]["lang_pred"], found[i]["score"], found[i]["accepted"]) == ("und", 0.0, False)
    assert not found[404]["accepted"] and all(0 <= r["score"] <= 1 for r in found.values())
    assert sum(found[i]["accepted"] for i, _ in held) == len(held)


def test_character_probabilities_sum_to_one():
    grams, n = np.unique(language.ngrams(["abc cab bca abba", "cab"])[0], return_counts=True)
    model = language.KneserNey(grams, n)
    context = grams[0] >> language.BITS << language.BITS
    letters = np.append(model.shares[1][0], np.uint64(999))
    assert model.probability(context | letters).sum() == pytest.approx(1)


def test_byte_bpe_matches_tiktoken(docs, texts, folder):
    import tiktoken

    path = os.path.join(folder, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = bpe.read_ranks(file.read().split(b"\n"))
    plain = tiktoken.Encoding("plain", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    odd = ["".join(rng.choices(" \n\ta'sb1.é\xa0\u3000\x1f😀", k=rng.randint(1, 40))) for _ in range(3000)] + ["it's   we'll \n x ", "a" * 3000]
    coder = bpe.BytePairs(ranks)
    for text, ids in zip(odd, coder.encode(odd), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()
    found = {r["doc_id"]: r for r in bpe.encode_documents(docs, path).collect()}
    for i, text, _ in texts:
        ids = plain.encode_ordinary(text or "")
        assert found[i]["n_tokens"] == len(ids)
        assert found[i]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert found[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_byte_bpe_of_long_words(folder):
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = bpe.read_ranks(file.read().split(b"\n"))
    rng = random.Random(2)
    # In these made-up vocabularies a merge can make a pair of a lower rank.
    single = [bytes([b]) for b in range(256)]
    odd = [{t: i for i, t in enumerate([*single, *dict.fromkeys(bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(30))])} for _ in range(40)]
    for some in [ranks, *odd]:
        plain = tiktoken.Encoding("plain", pat_str=bpe.PATTERN, mergeable_ranks=some, special_tokens={})
        texts = ["".join(rng.choices(letters, k=n)) for letters in ("abc", "a", "theandingé中") for n in (300, 1000)]
        for text, ids in zip(texts, bpe.BytePairs(some).encode(texts), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(text)


def test_toxicity_grades(spark):
    # The insults are made up for the test.
    rng = random.Random(5)
    rows = []
    for i in range(600):
        words, bad = prose(rng, "en", 60).split(), rng.choice([0, 0, 0, 1, 4])
        rows.append((i, " ".join(rng.sample(words + [rng.choice(["blorg", "snarf"])] * bad, len(words) + bad)), int(bad > 0), bad))
    docs = spark.createDataFrame([(i, t) for i, t, _, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x, _ in rows if i < 400], "doc_id long, toxic int")
    found = {r["doc_id"]: r for r in toxicity.grade(docs, toxicity.fit(docs, labels)).collect()}
    assert all(found[i]["toxic_pred"] == bool(x) for i, _, x, _ in rows if i >= 400)
    mean = lambda bad: np.mean([found[i]["severity"] for i, _, _, b in rows if b == bad and i >= 400])
    assert mean(0) < 0.3 < mean(1) < mean(4)
    assert not found[900]["toxic_pred"] and not found[901]["toxic_pred"]


def test_packing(docs, texts, folder):
    from tokenizers import Tokenizer

    path = os.path.join(folder, "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    rows = packing.pack(docs, path, length=256, windows=4, slack=4).toPandas()
    total = 0
    for i, text, _ in texts:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = rows[rows.doc_id == i].sort_values("start")
        assert (own.doc_tokens == len(ids)).all() and own.length.sum() == len(ids)
        for start, length, crc in zip(own.start, own.length, own.ids_crc32, strict=True):
            assert zlib.crc32(ids[start : start + length].tobytes()) == crc
        total += len(ids)
    sizes = rows.groupby("sequence_id").length.sum()
    assert sizes.max() <= 256
    assert sum(0 if n & (n - 1) == 0 else 256 - n for n in sizes) <= 0.02 * total
    ordered = rows.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()


def test_added_tokens_in_texts(folder):
    from tokenizers import Tokenizer

    path = os.path.join(folder, "word_bpe_49k.json")
    plain, words = Tokenizer.from_file(path), packing.WordTokens(path)
    for text in ("a<|endoftext|>b", "<|startoftext|><|endoftext|>", "it'<|endoftext|>s  \n", "a\u0301<|endoftext|>\u0301", "no <|EndOfText|> mark"):
        assert np.frombuffer(words.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_repeated_passages(docs, texts):
    rows = {r["doc_id"]: r for r in lines.drop_repeats(docs).collect()}
    assert len(rows) == len(texts)
    original = {i: t for i, t, _ in texts}
    passage = original[200].split("\n")[1]
    assert rows[200]["text"] == original[200]
    for i in range(201, 205):
        first, _, last = original[i].split("\n")
        assert passage not in rows[i]["text"] and first in rows[i]["text"] and last in rows[i]["text"]
    assert all(rows[i]["text"] == original[i] for i in (*range(120), 400, 401, 402, 405))
    assert lines.drop_repeats(docs.limit(0)).count() == 0


def test_repeated_passages_match_a_plain_search(spark):
    rng = random.Random(5)
    new = lambda n: [f"w{rng.random()}" + "." * (rng.random() < 0.1) for _ in range(n)]
    inside, middle, short = new(52), new(30), new(49)
    shared = new(15) + middle + new(15)
    rows = [new(9) + middle + new(40), new(7) + shared + new(3), new(60) + inside + new(5), new(8) + shared + new(20), new(3) + inside + new(30) + short, short + new(9), new(2) + inside]
    rows += [["la"] * 130, new(20) + inside + new(9) + inside, [*new(5), "ä", *shared[5:58], "\u4e16"]]
    texts = ["".join(w + rng.choice([" ", "\n", "  "]) for w in words) for words in rows]
    found = {r["doc_id"]: r for r in lines.drop_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)).collect()}
    first = {}
    for i, words in enumerate(rows):
        gone = set()
        for k in range(len(words) - 49):
            j, at = first.setdefault(tuple(words[k : k + 50]), (i, k))
            if j < i or at + 50 <= k:
                gone |= set(range(k, k + 50))
        parts = re.findall(r"\S+\s+", texts[i])
        assert found[i]["text"] == "".join(p for k, p in enumerate(parts) if k not in gone)
        assert found[i]["deleted_words"] == len(gone)
    assert [found[i]["deleted_words"] for i in range(7)] == [0, 0, 0, 60, 52, 0, 52]


def test_passages_around_a_more_common_one(spark):
    rng = random.Random(6)
    new = lambda n: [" ".join(f"w{rng.random()}" for _ in range(10)) + ".\n" for _ in range(n)]
    rows, left = [], {}
    for i in range(0, 60, 3):
        before, middle, after, last = new(2), new(3), new(2), new(3)
        rows += [(i, "".join(new(2) + middle + new(2))), (i + 1, "".join(new(3) + before + middle + after)), (i + 2, "".join(before + middle + after + last))]
        left |= {i: rows[-3][1], i + 1: rows[-2][1], i + 2: "".join(last)}
    assert {r["doc_id"]: r["text"] for r in lines.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == left


def test_repeated_passages_keep_other_columns(spark):
    passage = " ".join(f"w{k}" for k in range(60))
    rows = [(i, f"own{i} {passage}", -i, [i], None) for i in range(4)]
    found = lines.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string, _key int, _RUNS array<int>, k string"))
    assert found.columns == ["doc_id", "text", "_key", "_RUNS", "k", "deleted_words"]
    assert sorted(tuple(r) for r in found.collect()) == [(i, f"own{i} " + passage * (i == 0), -i, [i], None, 60 * (i > 0)) for i in range(4)]


def test_near_duplicates(spark, docs, texts):
    rng = random.Random(8)
    base = prose(rng, "en", 150).split()
    edited = []
    for i in range(60):
        words = list(base)
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = f"new{rng.random()}"
        edited.append((1000 + i, " ".join(words)))
    rows = [(i, t) for i, t, _ in texts] + edited
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert {i: r["component_id"] for i, r in found.items()} == group
    assert all(r["n_shingles"] == len(sets[i]) and r["kept"] == (group[i] == i) for i, r in found.items())


def test_components_of_a_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(60, 50), (70, 70), (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {50: 50, 60: 50, 70: 70}


def test_token_totals(spark, docs, folder, tmp_path):
    counts = token_totals.count_tokens(docs, os.path.join(folder, "word_bpe_49k.json"), "one").cache()
    none = F.lit(None).cast("long")
    table = str(tmp_path / "totals")
    new = counts.select(F.lit("insert").alias("kind"), "source", "lang", "tokenizer", "tokens", none.alias("old_tokens"))
    gone = counts.where("doc_id < 10").select(F.lit("delete").alias("kind"), "source", "lang", "tokenizer", "tokens", none.alias("old_tokens"))
    more = counts.where("doc_id = 20").select(F.lit("revise").alias("kind"), "source", "lang", "tokenizer", (F.col("tokens") + 7).alias("tokens"), F.col("tokens").alias("old_tokens"))
    token_totals.commit(new, table, 0)
    for _ in range(2):
        token_totals.commit(gone.unionAll(more), table, 1)
    found = {r["lang"]: (r["documents"], r["tokens"]) for r in token_totals.totals(spark, table).collect()}
    left = counts.where("doc_id >= 10").groupBy("lang").agg(F.count("*").alias("n"), F.sum(F.col("tokens") + F.when(F.col("doc_id") == 20, 7).otherwise(0)).alias("t")).collect()
    assert found == {r["lang"]: (r["n"], r["t"]) for r in left}


def test_chat_windows(spark):
    # Made-up turns; some hold the control strings of the template or of others.
    rng = random.Random(2)
    rows = [(1, 0, "system", "be brief")] + [(1, k, ("user", "assistant")[k % 2 == 0], rng.choice(["</s>[INST] <|end|> \\", "word " * rng.randint(1, 900), "\\<|turn|>\n"])) for k in range(1, 30)]
    rows += [(2, 0, "user", None), (2, 1, "assistant", ""), (3, 0, None, "x"), (3, 0, None, "x"), (4, 0, "assistant", "long " * 9000)]
    windows = chat.windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=512)
    found = {r["conv_id"]: r for r in chat.read_back(windows).collect()}
    for conv in (1, 2, 3, 4):
        turns = sorted((t, r or "", x or "") for c, t, r, x in rows if c == conv)
        learned = "".join(x for _, r, x in turns if r == "assistant")
        assert found[conv]["n_turns"] == len(turns)
        assert found[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in turns).encode()).hexdigest()
        assert (found[conv]["loss_chars"], found[conv]["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    later = [w for w in windows.collect() if w["conv_id"] == 1 and w["window"] > 0]
    assert later and all(w["formatted"].startswith("<|turn|>system\nbe brief<|end|>") for w in later)


def test_chat_windows_keep_their_budget(spark):
    # Made-up turns: Chinese text, a long system turn, and a column of token counts.
    rng = random.Random(3)
    rows = [(1, k, ("user", "assistant")[k % 2], "\u4f60\u597d" * rng.randint(1, 60)) for k in range(40)]
    rows += [(2, 0, "system", "rule " * 250), *[(2, k, ("assistant", "user")[k % 2], "word " * rng.randint(1, 80)) for k in range(1, 40)]]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat.windows(turns, budget=512).withColumn("size", chat.estimated_tokens(F.col("formatted"))).collect()
    assert len({(r["conv_id"], r["window"]) for r in found}) > 10 and max(r["size"] for r in found) <= 512
    assert {r["repeated"] for r in found if r["conv_id"] == 2 and r["window"] > 1} <= {1, 2, 3}
    counted = chat.windows(turns.withColumn("n", F.lit(100)), budget=512, tokens="n").where("conv_id = 1").collect()
    assert all(r["formatted"].count(chat.START) <= 4 for r in counted) and len(counted) >= 20


def test_severity_follows_given_grades(spark):
    # The insults are made up for the test; a worse one has the higher grade.
    rng = random.Random(6)
    rows = [(i, " ".join([*prose(rng, "en", 40).split(), *(["blorg"] if grade == 1 else ["snarf"] if grade == 2 else [])]), grade) for i in range(900) for grade in [rng.choice([0, 0, 1, 2])]]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, g) for i, _, g in rows if i < 600], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    found = {r["doc_id"]: r["severity"] for r in toxicity.grade(docs, model).collect()}
    assert len(model.thresholds) == 2
    assert np.mean([round(found[i]) == g for i, _, g in rows if i >= 600]) >= 0.95


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((3000, 16))
    vectors[100:1500] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] + [1.0] * 15), (5003, [1.0, None] * 8)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.search(data.where("vec_id % 50 = 0"), data, block=1000).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        own = found[found.query_id == query].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5] and query not in set(own.vec_id)
        scores = np.round(unit @ unit[query], 12)
        scores[query] = -2
        hits += len(set(np.lexsort((np.arange(3000), -scores))[:5]) & set(own.vec_id))
    assert hits / 300 >= 0.9
    assert found[found.query_id == 200].sort_values("rank").vec_id.tolist() == [100, 101, 102, 103, 104]
