"""The document operators against brute force, round trips and held-out rows; all texts are made up for the tests."""

from __future__ import annotations

import io
import os
import random
import re
import struct
import zlib

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adpulse.llm import chat_format, decontamination, language_id, licenses, mixing, quality, secrets, simhash, syncmers, token_files

DOCS = "doc_id long, text string, lang string, source string, n_chars long, key string"
ODD = [None, "", " ", "\n\n", "7 . !", "word", "two words", "é", "a  b \n c", "x" * 50_000, "tie tie tie tie tie tie"]
WORDS = {"aa": "lorem ipsum dolor amet elit sed tempor magna".split(), "bb": "wik zorg huys vlyt kraan zwerk dyk vorst".split()}


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def documents(spark, texts, langs=None):
    """Documents with a column whose name clashes with one the operators use inside."""
    langs = langs or [None] * len(texts)
    return spark.createDataFrame([(i, t, x, None, None, "clash") for i, (t, x) in enumerate(zip(texts, langs, strict=True))], DOCS)


def prose(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def test_languages_of_held_out_and_odd_texts(spark):
    rng = random.Random(1)
    langs = [rng.choice(["aa", "bb"]) for _ in range(80)]
    docs = documents(spark, [prose(rng, x, 30) for x in langs], langs)
    profiles = language_id.learn_profiles(docs.where("doc_id < 40"))
    guess = lambda df: [r.g for r in df.orderBy("doc_id").select(language_id.language_of(F.col("text"), profiles).alias("g")).collect()]
    assert [g.lang for g in guess(docs)] == langs
    odd = guess(documents(spark, ODD))
    assert [g.lang == "und" for g in odd] == [not re.search(r"[^\W\d_]", t or "") for t in ODD]
    assert all(0 <= g.score <= 1 for g in odd)
    none = language_id.learn_profiles(docs.limit(0))
    assert language_id.nearest_language("text", none) == ("und", 0.0)


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(2)
    base = [prose(rng, "aa", n) for n in (4, 30, 300)]
    texts = [*ODD, *base, *base, *(re.sub("lorem", "LOREM", t, count=1) for t in base)]
    for t in base:
        words = t.split()
        texts += [" ".join([*words[:i], "new", *words[i + 1:]]) for i in range(0, len(words), 7)]
    prints = [simhash.simhash(t) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min(label[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2) for a in prints]
    docs = documents(spark, texts)
    got = simhash.near_duplicate_groups(docs).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == label
    assert [r.fingerprint % 2 ** 64 for r in got] == prints
    kept = simhash.without_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(label))
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_benchmark_words_are_found_where_they_stand(spark):
    item = "One two, three four five six seven eight nine ten ELEVEN twelve"
    texts = [*ODD, f"é before {item.upper()}!! after", "one two three", "x short Item y", f"{item} {item}", "shorty item"]
    docs = documents(spark, texts)
    items = spark.createDataFrame([(3, item), (10, "short item"), (2, item), (None, "tie tie"), (5, None), (6, "?")], "item_id long, text string")
    for block in (5, 1000):
        found = decontamination.with_benchmark_matches(docs, items, block_words=block).orderBy("doc_id")
        rows = found.select("text", "matches.*").collect()
        assert [sum(s.end_word - s.first_word for s in r.spans) for r in rows] == [0] * 10 + [6, 12, 0, 2, 24, 0]
        assert rows[11]["items"] == ["2", "3"] and rows[10]["items"] == []
        assert rows[11].text[rows[11].spans[0].start:rows[11].spans[0].end] == item.upper()
    assert decontamination.with_benchmark_matches(docs, items.limit(0)).where(F.size("matches.spans") > 0).count() == 0


def test_token_files_give_back_every_document(spark):
    texts = [*ODD, "don't  stop.\nnow, 3.5 x", "<|endoftext|>", "日本語 の、 テキスト."]
    docs = documents(spark, texts).repartition(5)
    manifest = token_files.write_token_files(docs, vocabulary())
    got = token_files.read_token_files(spark, manifest).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(vocabulary()), 0
    tokenizer.encode_special_tokens = True
    for row, text in zip(got, texts, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        raw = struct.pack(f"<{len(ids)}I", *ids)
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(raw))
        start += len(ids)
    assert token_files.read_token_files(spark, token_files.write_token_files(docs.limit(0), vocabulary())).count() == 0


def test_one_document_is_unpacked_alone_and_checked():
    sink = io.BytesIO()
    writer = token_files.TokenFileWriter(sink)
    for key, ids in ((5, b"\1\0\0\0" * 9), (None, b""), (9, b"\2\0\0\0")):
        writer.add(key, ids)
    writer.finish()
    file = token_files.TokenFile(io.BytesIO(sink.getvalue()))
    assert file.places(9) == [2] and file.document(2) == b"\2\0\0\0" and len(file) == 3
    # A byte of the first document's checksum, damaged for the test.
    damaged = bytearray(sink.getvalue())
    damaged[int(file.starts[1]) - 1] ^= 255
    file = token_files.TokenFile(io.BytesIO(bytes(damaged)))
    assert file.document(2) == b"\2\0\0\0"
    with pytest.raises(zstandard.ZstdError):
        file.document(0)


def test_mixture_meets_its_targets(spark):
    rng = random.Random(3)
    langs = ["aa"] * 90 + ["bb"] * 10
    docs = documents(spark, [*[prose(rng, x, 40) for x in langs], *ODD], langs + [None] * len(ODD))
    rated = mixing.with_rates(docs, targets={"aa": 3000.0, "bb": 1000.0})
    totals = rated.select(F.explode("domains"), "tokens", "rate").groupBy("key").agg(
        F.sum(F.col("value") * F.col("tokens") * F.col("rate")).alias("n")).collect()
    assert {r.key: round(r.n, -1) for r in totals} == {"aa": 3000, "bb": 1000}
    assert rated.where("rate < 0 or copies is null").count() == 0 and rated.count() == docs.count()
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns and mixed.where("lang = 'aa'").select("doc_id").distinct().count() == 90
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_a_rare_domain_keeps_its_tokens_in_a_sample(spark):
    rng = random.Random(9)
    langs = ["aa"] * 3000 + ["bb"] * 2
    docs = documents(spark, [prose(rng, x, 40) for x in langs], langs)
    rated = mixing.with_rates(docs, targets={"aa": 120_000.0, "bb": 160.0}, sample_per_domain=100)
    rare = rated.where("document.lang = 'bb'").collect()
    assert len(rare) == 2 and all(r.domains["bb"] > 0.9 and 1.8 < r.rate < 2.2 for r in rare)
    with pytest.raises(ValueError, match="cc"):
        mixing.with_rates(docs, targets={"aa": 1.0, "cc": 1.0})


def used_tokens(scored, rate, count):
    used = scored.select(*[F.col("tokens") * F.col("domains")[i] * rate for i in range(count)])
    return [sum(column) for column in zip(*used.collect(), strict=True)]


def test_overlapping_domains_meet_their_targets(spark):
    rows = [(10, [0.4 if i == own else 0.2 for i in range(4)]) for own in range(4) for _ in range(50)]
    scored = spark.createDataFrame(rows, "tokens long, domains array<double>")
    for goal in ([800.0, 500.0, 500.0, 500.0], [300.0, 250.0, 250.0, 200.0]):
        rate = mixing.fit_rates(scored, tuple("abcd"), dict(zip("abcd", goal, strict=True)))
        assert used_tokens(scored, rate, 4) == pytest.approx(goal, rel=1e-3)
    # No rates give one domain everything: the nearest totals are found and no rate is negative.
    rate = mixing.fit_rates(scored, tuple("abcd"), {"a": 2000.0})
    assert scored.where(rate < 0).isEmpty() and used_tokens(scored, rate, 4)[0] > 500
    with pytest.raises(RuntimeError, match="after 0 steps"):
        mixing.fit_rates(scored, tuple("abcd"), {"a": 2000.0}, max_steps=0)


def test_quality_of_held_out_documents(spark):
    rng = random.Random(4)
    good = [prose(rng, "aa", 60) for _ in range(60)]
    texts = [t if i % 4 else t.replace(" ", "!! ").upper() for i, t in enumerate(good)]
    docs = documents(spark, texts).withColumn("quality", (F.col("doc_id") % 4 > 0).cast("int"))
    model = quality.learn_quality(docs, docs.where("doc_id < 40").select("doc_id", "quality"))
    scored = docs.withColumn("score", quality.quality_of(F.col("text"), model)).where("doc_id >= 40").collect()
    assert all((r.score >= quality.GOOD) == (r.quality == 1) for r in scored)
    odd = documents(spark, ODD).select(quality.quality_of(F.col("text"), model).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in odd)
    assert quality.learn_quality(docs, docs.limit(0)).score(np.zeros((1, len(quality.FEATURES)))) == pytest.approx(quality.GOOD)


def test_chat_segments_come_back_unchanged(spark):
    texts = ["<|end|>", "\\<|turn|> \\\\<|end|>\\", "plain", None, "", "a\\", "<|<|end|>"]
    rows = [(c, t, "assistant" if t % 2 else "user", texts[(c + t) % len(texts)]) for c in range(7) for t in range(5)]
    rows += [(7, None, None, None), (7, 0, "user", "twice"), (7, 0, "user", "twice")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    layout = chat_format.chat_format(vocabulary())
    got = chat_format.format_conversations(turns, vocabulary()).collect()
    assert len(got) == 8
    for row in got:
        want = [(r or "", t or "") for c, _, r, t in sorted(rows, key=lambda x: (x[0], -1 if x[1] is None else x[1])) if c == row.conv_id]
        ids = np.array(row.ids)
        assert layout.turns(ids) == want
        assert layout.learned_text(ids, np.array(row.loss)) == "".join(t for r, t in want if r == "assistant")
        assert len(re.findall(r"(?<!\\)<\|turn\|>", layout.shown(ids))) == len(want)
    assert chat_format.format_conversations(turns.limit(0), vocabulary()).count() == 0


def test_fingerprints_tell_edits_from_other_texts(spark):
    rng = random.Random(5)
    text = " ".join(f"w{rng.randrange(5000)}" for _ in range(800))
    other = " ".join(f"w{rng.randrange(5000)}" for _ in range(800))
    words = text.split()
    rows = [(1, text, text, other), (2, text, " ".join(["new", "start", *words[:600], *other.split()[:200]]), None),
            *((9 + i, t, t, "other words stand here now") for i, t in enumerate(ODD))]
    got = syncmers.compare_versions(spark.createDataFrame(rows, "doc_id long, text string, edited_text string, next_text string"))
    got = {r.doc_id: r for r in got.collect()}
    assert got[1].near_edited == 1 and got[1].near_next < 0.1 and got[1].fingerprint == got[2].fingerprint
    assert 0.6 < got[2].near_edited < 0.9
    assert all(got[9 + i].near_edited == 1 and got[9 + i].fingerprint for i in range(len(ODD)))


def test_fingerprints_show_small_edits_moves_and_repeats(spark):
    rng = random.Random(10)
    words = [f"w{rng.randrange(5000)}" for _ in range(6000)]
    new = [f"n{i}" for i in range(1000)]
    passage = words[:20] * 15
    signs = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(2000))
    pairs = [(words, words[:3000] + new[:50] + words[3050:]), (words, words[3000:] + words[:3000]), (passage, passage[:225] + new[:75]),
             ([signs], [signs[:1500] + signs[:500][::-1]]), (["three", "short", "wordings"], ["three", "short", "wonders"])]
    rows = [(i, " ".join(a), " ".join(b), None) for i, (a, b) in enumerate(pairs)]
    got = syncmers.compare_versions(spark.createDataFrame(rows, "doc_id long, text string, edited_text string, next_text string"))
    near = [r.near_edited for r in got.orderBy("doc_id").collect()]
    assert 0.98 < near[0] < 1 and near[1] < 0.6 and all(0.65 < x < 0.85 for x in near[2:4]) and 0.4 < near[4] < 1, near


def test_likeness_of_very_long_texts(spark):
    rng = random.Random(11)
    words = [f"w{rng.randrange(50_000)}" for _ in range(500_000)]
    new = [f"n{i}" for i in range(125_000)]
    passage = [f"p{i}" for i in range(30)] * 2000
    pairs = [(words, words[:375_000] + new), (words, words[:9000] + new[:10] + words[9010:]), (words, words[250_000:] + words[:250_000]),
             (passage, passage[:45_000] + new[:15_000]), (words, new)]
    rows = [(i, " ".join(a), " ".join(b), None) for i, (a, b) in enumerate(pairs)]
    got = syncmers.compare_versions(spark.createDataFrame(rows, "doc_id long, text string, edited_text string, next_text string"))
    near = [r.near_edited for r in got.orderBy("doc_id").collect()]
    assert 0.7 < near[0] < 0.8 and 0.99 < near[1] < 1 and near[2] < 0.6 and 0.65 < near[3] < 0.85 and near[4] < 0.01, near


def test_likeness_is_the_same_for_short_and_long_texts(spark):
    rng, rows = random.Random(12), []
    for size in (1000, 3000, 6000, 40_000):
        words = [f"w{rng.randrange(5000)}" for _ in range(size)]
        scattered = [f"n{i}" if i % 40 == 7 else word for i, word in enumerate(words)]
        rows.append((size, " ".join(words), " ".join(scattered), " ".join(words[size // 10:] + words[:size // 10])))
    got = syncmers.compare_versions(spark.createDataFrame(rows, "doc_id long, text string, edited_text string, next_text string")).collect()
    assert all(0.88 < r.near_edited < 0.92 and 0.62 < r.near_next < 0.66 for r in got), got


def test_likeness_counts_common_anchors_by_how_far_they_moved(spark):
    def expected(a: list[int], b: list[int]) -> float:
        numbered = [[(x, line[:i].count(x)) for i, x in enumerate(line)] for line in (a, b)]
        first, second = ([x for x in line if x in other] for line, other in (numbered, numbered[::-1]))
        moved = sum(abs(i - second.index(x)) for i, x in enumerate(first))
        return (len(first) - 2 * moved / max(len(first), 1)) / max(len(a), len(b))

    rng = random.Random(13)
    pairs = [tuple([rng.randrange(12) * 390_000_000 for _ in range(rng.randint(1, 12))] for _ in "ab") for _ in range(300)]
    pairs += [(a, a[:rng.randint(1, len(a))] + b) for a, b in pairs[:50]] + [(a, a) for a, _ in pairs[:9]]
    rows = [tuple([(i, x) for i, x in enumerate(line)] for line in pair) for pair in pairs]
    anchors = "array<struct<place:int,hash:bigint>>"
    got = spark.createDataFrame(rows, f"a {anchors}, b {anchors}").select(syncmers.likeness(F.col("a"), F.col("b"))).collect()
    assert [r[0] for r in got] == pytest.approx([expected(*pair) for pair in pairs])


def test_secret_index_loses_no_match(spark):
    rng = random.Random(6)
    parts = ["password", "PassWd", "token", "api_key", "apikey", "SECRET", " = ", ":", '"', "abc123xyz", "é ", "ab", "AKIA", "A1B2C3D4E5F6G7H8",
             "0123456789abcdef01234567", "\n", "-", " word "]
    texts = [*ODD, *("".join(rng.choice(parts) for _ in range(12)) for _ in range(400))]
    found = {r.doc_id: r.spans for r in secrets.find_secrets(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        want = []
        for rank, rule in enumerate(secrets.RULES):
            want += [(m.start(), rank, m.end()) for m in re.finditer(rule.pattern, text or "", re.ASCII) if len(m[rule.group]) >= rule.least]
        assert [(s.start, s.rank, s.end) for s in found[i]] == sorted(want), text
    many = "é token=abcdefgh\n" * 40_000
    spans = secrets.find_secrets(documents(spark, [many])).first().spans
    assert [(s.start, s.end) for s in spans] == [(i + 2, i + 16) for i in range(0, 40_000 * 17, 17)]
    assert secrets.trigram_query("(abc|xyzw)+[0-9]") == {frozenset({"abc"}), frozenset({"xyz", "yzw"})}
    assert secrets.find_secrets(documents(spark, texts).limit(0)).count() == 0


def test_licence_notices_are_told_from_prose(spark):
    rng = random.Random(7)
    notice = {1: ("mit", "Released under the MIT License."), 5: ("apache", "Licensed under the Apache License, Version 3.0."),
              7: ("cc-by-nc", "Licensed under CC BY-NC 3.0.")}
    texts = [prose(rng, "aa", 20) + "\n" + notice.get(i, ("", "You need a license to drive this car."))[1] for i in range(12)]
    docs = documents(spark, [*texts, *ODD, *[prose(rng, "bb", 9) for _ in range(300)]])
    found = licenses.find_notices(docs, licenses.learn_notices(docs)).collect()
    assert {r.doc_id: (r.family, r.notice) for r in found} == notice and {r.paragraph for r in found} == {1}


def test_a_licence_notice_in_a_third_of_the_documents_is_found(spark):
    rng = random.Random(8)
    texts = [prose(rng, "aa", 20) + ("\nReleased under the MIT License." if i % 3 == 0 else "\nHe came mit der Bahn.") for i in range(300)]
    docs = documents(spark, texts)
    found = licenses.find_notices(docs, licenses.learn_notices(docs)).collect()
    assert sorted((r.doc_id, r.family) for r in found) == [(i, "mit") for i in range(0, 300, 3)]
