"""Language model, whitening and token alignment against plain versions, and the pipeline's results."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starsieve.llm import alignment, bigrams, whitening
from starsieve.session import fresh_dir
from tests.llm.test_text_operators import DOCS, prose

# Made-up texts with control strings, odd spaces, rare characters and very long words.
ODD = [
    (900, None), (901, ""), (902, "  a  \n\n  b \t c\xa0　 é \U0001d11e\U0001d11e x  "), (903, "▁ x"), (904, "<|endoftext|> </s> <0x0A>"),
    (905, " "), (906, "\x1f x\x1c y\x85 z"), (907, "a" * 20_000), (908, "\n x\n\n  y"), (909, "日本語 ‍​ x"), (None, "ab c"), (910, "it's   we'll 12345"),
]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(12)
    return [*[(i, prose(rng, rng.choice(["en", "de"]), rng.randint(1, 120))) for i in range(80)], *ODD, (80, ODD[2][1]), (81, ODD[2][1])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    path = fresh_dir(spark, "texts")
    spark.createDataFrame(texts, "doc_id long, text string").repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def aligned(rows, folder: str) -> dict:
    """Each text's totals, groups and usual links, token by token."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    totals, links, held = {}, {}, Counter()
    for i, text in rows:
        raw, groups = (" " + (text or "")).encode(), []
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(byte[c] for c in first.id_to_token(x)) for x in a]
        bytes_b = [bytes([int(second.id_to_piece(x)[1:-1], 16)]) if second.is_byte(x) else second.id_to_piece(x).replace("▁", " ").encode() for x in b]
        if b"".join(bytes_a) != raw or b"".join(bytes_b) != raw:
            a = b = []
        ends = [np.cumsum([len(t) for t in x]).tolist() for x in (bytes_a, bytes_b)] if a else [[], []]
        start = [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            stop = [ends[0].index(end) + 1, ends[1].index(end) + 1]
            groups.append((a[start[0] : stop[0]], b[start[1] : stop[1]]))
            start = stop
        links[i] = [(x, y) for g, h in groups for x in g for y in h]
        held.update(set(links[i]))
        written = ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups)
        totals[i] = (len(a), len(b), len(groups), len(links[i])), hashlib.sha256(written.encode()).hexdigest() if a else ""
    most = defaultdict(int)
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    return {i: (*t, sum(held[p] == most[p[0]] for p in links[i]), sum(held[p] for p in links[i]), digest) for i, (t, digest) in totals.items()}


def test_token_alignment(docs, texts):
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = {r[0]: tuple(r)[1:] for r in alignment.align_tokens(docs.withColumn("n_a", F.lit("clash")), *paths, block=3000).collect()}
    assert found == aligned(texts, folder)
    assert alignment.align_tokens(docs.limit(0), *paths).count() == 0


def test_groups_of_a_word_are_written_from_prepared_names():
    """Ids are turned into text once for each vocabulary, not once for each token."""
    folder = os.environ["TOKENIZER_DIR"]
    aligner = alignment.Aligner(*(os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")))
    assert aligner.names_a[:, 12].tolist() == ["12,", "12|"] and aligner.names_b[:, 7].tolist() == ["7,", "7;"]
    words = [" the", " \U0001d518x", " unbelievably"]
    found = aligner.align(words)
    for word, groups, totals in zip(words, found.groups, found.totals.T.tolist(), strict=True):
        pairs = [[side.split(",") for side in group.split("|")] for group in groups.split(";")[:-1]]
        assert [int(i) for a, _ in pairs for i in a] == aligner.first.encode(word, add_special_tokens=False).ids
        assert [int(i) for _, b in pairs for i in b] == aligner.second.encode(word[1:])
        assert totals == [sum(len(a) for a, _ in pairs), sum(len(b) for _, b in pairs), len(pairs), sum(len(a) * len(b) for a, b in pairs)]


def test_token_alignment_stores_short_rows(spark, docs, texts, tmp_path, monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    monkeypatch.setattr(alignment, "RUN", 100)
    monkeypatch.setattr(alignment, "fresh_dir", lambda *_: f"file://{tmp_path}/aligned")
    assert {r[0]: tuple(r)[1:] for r in alignment.align_tokens(docs, *paths).collect()} == aligned(texts, folder)
    longest = max(len((t or "").split(" ")) for _, t in texts) + 1
    assert spark.read.parquet(f"file://{tmp_path}/aligned").agg(F.max(F.size("words"))).first()[0] <= 100 + longest


def scores(train: list[str | None], rows) -> dict:
    """Modified Kneser-Ney with dictionaries: tokens, known ones, and both log10 probabilities."""
    split = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), ""]
    count, pair = Counter(), Counter()
    for text in train:
        words = split(text)
        count.update(words)
        pair.update(zip(["", *words], words))
    total, size = sum(count.values()), len(count)
    before = Counter(w for _, w in pair)
    taken, taken_alone = (bigrams.discounts(np.array([sum(v == k for v in c.values()) for k in (1, 2, 3, 4)])) for c in (pair, before))
    left = defaultdict(float)
    for (h, _), n in pair.items():
        left[h] += taken[min(n, 3)]
    spare = sum(taken_alone[min(n, 3)] for n in before.values()) / (size + 1)
    alone = lambda w: ((before[w] - taken_alone[min(before[w], 3)] if w in before else 0) + spare) / len(pair)

    def chance(h: str, w: str) -> float:
        if h not in count:
            return alone(w)
        n = pair.get((h, w), 0)
        return ((n - taken[min(n, 3)] if n else 0) + left[h] * alone(w)) / count[h]

    for h in ("", max(count, key=count.get), "never seen"):
        assert sum(chance(h, w) for w in count) + chance(h, "never seen") == pytest.approx(1)
    out = {}
    for i, text in rows:
        words = split(text)
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (size + 1))) for w in words)
        out[i] = len(words), sum(w in count for w in words), base, sum(math.log10(chance(h, w)) for h, w in zip(["", *words], words))
    return out


def test_language_model(docs, texts):
    train = F.coalesce(F.col("doc_id") % 3 != 0, F.lit(True))
    model = bigrams.fit(docs.where(train), file_bytes=2000, block=3000)
    found = {r[0]: tuple(r)[1:5] for r in bigrams.score(docs, model, block=5000).collect()}
    expected = scores([t for i, t in texts if i is None or i % 3], texts)
    assert found.keys() == expected.keys()
    for i, row in expected.items():
        assert found[i] == pytest.approx(row, rel=1e-9)
    nothing = bigrams.fit(docs.limit(0))
    assert {(r["n_known"], r["score"]) for r in bigrams.score(docs, nothing).collect()} == {(0, 0.0)}
    assert bigrams.score(docs.limit(0), model).count() == 0


def test_whitening(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((400, 6)) * [5, 3, 2, 1, 0.5, 0]
    vectors[100:200] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500, None), (501, []), (502, [float("inf")] * 6), (503, [1.0, None] * 3), (504, [1.0])]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = whitening.whiten(data).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(256 * vectors)
    once = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(once.T, bias=True))
    plain = (x - once.mean(axis=0)) @ directions[:, :-5:-1] / np.sqrt(values[:-5:-1])
    own = found.whitened.to_numpy().reshape(400, 4)
    assert np.abs(own * np.sign((own * plain).sum(axis=0)) - plain).max() < 1e-9
    assert found.explained.to_numpy()[:4] == pytest.approx(values[:-5:-1] / values.sum())
    n = len(once)
    assert (found.deviation.to_numpy()[::4] == ((n * x - once.sum(axis=0)) ** 2).sum(axis=1)).all()
    assert found.identity_error.max() < 1e-9 and (found.n == n).all()
    assert whitening.whiten(data.where("vec_id between 100 and 199")).count() == 0
    assert whitening.whiten(data.limit(0)).count() == 0


def test_pipeline_keeps_what_it_should(spark, tmp_path):
    # Made-up documents: near copies with and without an ID, toxic ones, a shared passage and a text without words.
    rng = random.Random(9)
    rows = [(i, prose(rng, lang := rng.choice(["en", "de"]), rng.randint(60, 200)), lang) for i in range(300)]
    rows = [(i, t + (" blorg snarf" if i % 10 == 0 else ""), lang) for i, t, lang in rows]
    passage = prose(rng, "en", 80)
    rows += [(400 + i, f"{prose(rng, 'en', 60)}\n{passage}\n{prose(rng, 'en', 60)}", "en") for i in range(2)]
    only = prose(rng, "en", 150)
    rows += [(None, only, "en"), (None, only + " end", "en"), (None, prose(rng, "en", 120), "en"), (450, rows[1][1], "en"), (451, "12 !", "en"), (452, None, None)]
    docs = spark.createDataFrame([(i, t, lang, None, None) for i, t, lang in rows], DOCS)
    spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        path = fresh_dir(spark, "stage")
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        docs = spark.read.parquet(path)
        left[name] = [tuple(r)[:2] for r in docs.collect()]
    ids = lambda name: Counter(r[0] for r in left[name])
    clean = {i for i in range(300) if i % 10}
    assert ids("language identification").keys() == {*range(300), 400, 401, 450, None}
    assert ids("toxicity").keys() == clean | {400, 401, 450, None}
    assert sum(passage in t for _, t in left["repeated passages"]) == 1
    assert clean - {1} <= ids("near duplicates").keys() and ids("near duplicates")[None] == 2
    assert ids("packing").keys() == ids("near duplicates").keys()
