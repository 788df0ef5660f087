"""Phrase mining, chat formatting and the filter audit against brute-force versions.

All texts and turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from reelhouse.llm import chat_format, collocations, filter_audit

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def best_phrases(rows, top, least):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(found)
            counts[lang].update(tuple(found[i : i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
    out = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        absorbed = {
            q[i : i + k] for q, b in frequent.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
            if 100 * b >= 80 * frequent[q[i : i + k]]
        }
        ranked = []
        for p in frequent.keys() - absorbed:
            score, k = min((2_000_000 * count[p] // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -count[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def chatter(seed: int, words: int) -> str:
    """Few words, often in fixed groups, so that phrases repeat, nest and tie."""
    draw = random.Random(seed)
    parts = ["the", "a", "Of", "of", "red fox", "quick red fox", "terms of use apply", "été", "x%", "\t", ".", ", ", "\n", "日本 語", "a a a a a"]
    return " ".join(draw.choices(parts, k=words))


@pytest.mark.parametrize(("top", "least"), [(2000, 30), (3, 3), (12, 2)])
def test_phrases_match_brute_force(spark, top, least):
    rows = [(("en", "fr", None, "rare")[min(i % 7, 3)], chatter(i, 60)) for i in range(60)]
    rows += [("en", None), ("en", ""), ("fr", " \n"), ("one", "word"), ("en", rows[0][1]), ("en", rows[0][1])]
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "lang string, text string, w1 int, score int").repartition(5)
    assert sorted(map(tuple, collocations.collocations(docs, top, least).collect())) == best_phrases(rows, top, least)


def test_floor_is_lowered_until_enough_phrases_survive(spark):
    """Nearly all of the best pairs lie inside longer phrases, so the first floor is too high."""
    groups = [f"g{i} h{i} i{i} j{i}" for i in range(40)]
    texts = [". ".join(groups)] * 5 + [". ".join(f"common{i % 7} rest{i}" for i in range(90))] * 4
    rows = [("en", text) for text in texts]
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, collocations.collocations(docs, 45, 3).collect())) == best_phrases(rows, 45, 3)


def test_no_documents_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


# Texts that look like the template's own control strings, made up for the test.
TRICKS = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_sep|>", "<", "|>", "<\\\\|", "<|", "a\n\nb", "", None, "$1 \\1", "<|br|>", "\\"]


def test_conversations_come_back_whole(spark):
    draw = random.Random(3)
    roles = ["user", "assistant", "assistant", "system", "odd\nrole<|im_end|>\n", None, ""]
    rows = [(c % 40 if c % 11 else None, draw.choice([None, 0, 1, 2, 3, 4]), draw.choice(roles), draw.choice(TRICKS)) for c in range(400)]
    rows += rows[:20]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn int, role string, text string, segments string").repartition(4)
    got = {r.conv_id: r for r in chat_format.conversation_digests(turns).collect()}
    expected = defaultdict(list)
    for conv, turn, role, text in rows:
        expected[conv].append((-1 if turn is None else turn, role or "", text or ""))
    assert got.keys() == expected.keys()
    for conv, told in expected.items():
        told.sort()
        learned = "".join(text for _, role, text in told if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for _, role, text in told)
        assert got[conv].n_turns == len(told)
        assert got[conv].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_neighbouring_turns_of_a_role_share_a_message(spark):
    rows = [(1, 0, "user", "Hi"), (1, 1, "user", "there"), (1, 2, "assistant", "Yes?")]
    formatted = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    text = formatted.select(chat_format.formatted_text(F.col("segments"))).first()[0]
    assert text == "<|im_start|>user\nHi<|im_sep|>there<|im_end|>\n<|im_start|>assistant\nYes?<|im_end|>\n"
    assert "Python" not in formatted._jdf.queryExecution().executedPlan().toString()


def test_no_turns_no_conversations(spark):
    assert chat_format.conversation_digests(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).collect() == []


def failures(rows):
    first = {}
    for doc, text, _ in rows:
        if doc is not None:
            first[text or ""] = min(doc, first.get(text or "", doc))
    for doc, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found = {"A"} if len(words) < 200 else set()
        found |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
        found |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 3 * len(text) else set()
        found |= {"D"} if re.search("[#$%&*|]", text) else set()
        found |= {"E"} if doc is not None and first[text] < doc else set()
        yield doc, lang or "", found


def test_filter_orders_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "SHARD_BYTES", 3000)
    draw = random.Random(8)
    kinds = [
        lambda: " ".join(f"w{draw.randrange(900)}" for _ in range(draw.choice([150, 199, 200, 260]))),
        lambda: " ".join(draw.choices(["same", "few", "Words", "#"], k=300)), lambda: "LOUD " * 3 + "quiet " * draw.randrange(60), lambda: None, lambda: "",
    ]
    texts = [draw.choice(kinds)() for _ in range(90)]
    texts += draw.choices(texts, k=40)
    rows = [(draw.choice([i, i, i, i // 2, None]), text, draw.choice(["en", "de", None])) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([(*r, "clash", 7) for r in rows], "doc_id long, text string, lang string, part string, words int").repartition(3)
    marks = [(i, draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i in range(0, 130, 2)] + [(4, 1, 1), (None, 1, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    good, toxic = {i for i, q, _ in marks if q == 1 and i is not None}, {i for i, _, t in marks if t == 1 and i is not None}
    told = list(failures(rows))
    expected, removals = {}, Counter()
    for part in {part for _, part, _ in told}:
        mine = [(doc, fails) for doc, p, fails in told if p == part]
        for order in permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                earlier = set(order[: step - 1])
                here = [doc for doc, fails in mine if name in fails and not fails & earlier]
                removals[part, name] += len(here)
                expected[part, "".join(order), step] = (
                    sum(not fails & (earlier | {name}) for _, fails in mine), len(here),
                    sum(name in fails and bool(fails & earlier) for _, fails in mine), sum(fails == {name} for _, fails in mine),
                    sum(doc in good for doc in here), sum(doc in toxic for doc in here),
                )
    got = filter_audit.filter_interactions(docs, labels).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:9] for r in got} == expected
    assert len(got) == len(expected)
    assert all(r.shapley == removals[r.part, r.filter_order[r.step - 1]] for r in got)


def test_words_have_one_number_in_all_shards(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "SHARD_BYTES", 10)
    docs = spark.createDataFrame([(1, "b a b"), (2, "a c a a"), (3, None), (4, "c b c")], "doc_id long, text string")
    shards = filter_audit.document_term_shards(docs, F.struct("doc_id"), F.coalesce("text", F.lit(""))).collect()
    counts = Counter()
    for shard in shards:
        row_ends, columns, cells = map(filter_audit.unpacked, (shard.row_ends, shard.columns, shard.counts))
        assert len(row_ends) == len(shard.documents) and row_ends[-1] == len(columns)
        for column, count in zip(columns, cells):
            counts[shard.word_ids[column]] += int(count)
    assert len(shards) > 1 and sorted(counts.values()) == [3, 3, 4]


def test_no_documents_no_steps(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_interactions(docs, labels).collect() == []
