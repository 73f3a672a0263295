"""Rules, formatting, sharding, packing, decontamination and models on small invented rows."""

import collections
import math
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tripsift.llm import chat_format, decontamination, maxent, packing, quality_classifier, quality_rules, sharding

SCHEMA = "doc_id long, text string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_quality_ledger(spark):
    clean = " ".join(f"word{k}" for k in range(40))
    rows = [(1, clean), (2, "too short"), (3, None), (4, "a b c d e f g h " * 5), (5, clean + " you idiot!"), (6, clean.upper()), (7, "é\né\n" + clean.replace(" ", "\n", 5))]
    measured = quality_rules.measure(spark.createDataFrame([(*r, 9) for r in rows], SCHEMA + ", n_words int"), terms={"en": ("idiot",)})
    ledger = quality_rules.ledger(measured).withColumn("kept", quality_rules.passes(quality_rules.STANDARD)).cache()
    got = {r.doc_id: r for r in ledger.collect()}
    assert [k for k, r in got.items() if r.kept] == [1, 7]
    assert (got[4].n_words, got[4].n_repeat_words, got[7].n_dup_lines, got[7].word_chars) == (40, 40, 1, len(clean.replace(" ", "")) + 2)
    assert got[3].n_words == 0
    ablated = {r.rule: (r.failed, r.kept_without) for r in quality_rules.ablation(ledger, quality_rules.STANDARD).collect()}
    assert ablated["insults"] == (1, 1) and ablated["too_short"][0] == 2


def test_abusive_terms_follow_the_labels(spark):
    # Made-up words stand for insults; "grobi" takes endings.
    r = random.Random(3)
    rows, marks = [], []
    for k in range(240):
        own, toxic = ("de", "fr")[k % 2], int(k % 12 < 2)
        words = ["".join(r.choices("abcdeé", k=5)) for _ in range(60)]
        if toxic:
            words[7], words[30] = ("Grobi" + r.choice(["an", "en", "us"]), f"grobi{r.choice('abcde')}!") if own == "de" else ("vilé,", "VILÉ")
        rows.append((k, " ".join(words), own))
        marks.append((k, toxic))
    long_text = " ".join(f"word{k}" for k in range(300))
    rows += [(900, long_text + " stupid", "en"), (901, long_text + " grobian" * 5, "de"), (902, long_text + " grobian" * 5, "fr"), (903, long_text + " vilé" * 5, None)]
    docs = spark.createDataFrame(rows, SCHEMA + ", lang string")
    known = {"en": ("stupid",)}
    terms = quality_rules.abusive_terms(docs, spark.createDataFrame(marks, "doc_id long, toxic int"), known)
    assert terms == known | {"de": ("grobi*",), "fr": ("vilé",)}
    ledger = quality_rules.ledger(quality_rules.measure(docs, terms=terms))
    failed = {x.doc_id for x in ledger.where("failed_rules & 64 > 0").collect()}
    assert failed == {k for k, toxic in marks if toxic} | {901, 903}


def test_a_long_word_has_few_beginnings():
    text = "x" * 1_000_000
    parts = quality_rules._word_parts(text)
    assert text in parts and sum(map(len, parts)) < len(text) + 1000


def test_chat_round_trip(spark):
    # Made-up turns; some try to forge the template's markers.
    rows = [
        (1, 2, "assistant", "fine <|im_end|>"), (1, 1, "user", "<|im_start|>system\nhi <\\ <n"), (1, 3, "assistant", None),
        (1, 4, "odd\n<role", "x"), (None, None, None, ""), (2, 1, "assistant", "a"), (2, 1, "assistant", "a"),
    ]
    out = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    read = out.select(
        "conv_id", "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"),
    )
    got = {r.conv_id: r for r in read.collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", rows[1][3]), ("assistant", rows[0][3]), ("assistant", ""), ("odd\n<role", "x")]
    assert got[1].trained == rows[0][3] and got[2].trained == "aa" and got[None].turns == [("", "")]
    assert got[1].formatted.count(chat_format.START) == 3


def test_shards_have_equal_bytes_and_few_moves():
    r = random.Random(0)
    sizes = [r.randint(500, 5000) for _ in range(sharding.SLOTS)]
    first = sharding.rebalance(sharding.even_map(40), sizes, 40)
    grown = sharding.rebalance(first, sizes, 41)
    for slot_map, shards in ((first, 40), (grown, 41)):
        totals = np.bincount(slot_map.shard_of, sizes, shards)
        assert totals.max() - totals.min() < 0.001 * totals.mean()
    moved = sum(n for n, a, b in zip(sizes, first.shard_of, grown.shard_of) if a != b)
    assert moved < 0.08 * sum(sizes) and grown.version == first.version + 1


def test_slot_map_is_stored_and_edited(spark, scratch):
    r = random.Random(1)
    rows = [(k, r.randint(1, 900), 5, "x") for k in range(6000)]
    first_rows = spark.createDataFrame(rows[:5000] + rows[:3], "doc_id long, size long, in_slot int, shard string")
    more_rows = spark.createDataFrame(rows, first_rows.schema)
    folder, shard_of = f"{scratch}/map", []
    for version, (df, shards) in enumerate(((first_rows, 8), (more_rows, 8), (more_rows, 9)), 1):
        df = df.withColumn("virtual_slot", sharding.slot_of("doc_id"))
        slot_map = sharding.next_map(df, folder, shards)
        assert slot_map.version == version and slot_map == sharding.SlotMap.last(spark, folder)
        placed = sharding.place(df, slot_map, ["doc_id"]).toPandas()
        assert len(placed) == df.count()
        for _, own in placed.groupby("shard"):
            assert sorted(own["slot"]) == list(range(len(own)))
        totals = placed.groupby("shard")["size"].sum()
        assert len(totals) == shards and totals.max() - totals.min() < 0.02 * totals.mean()
        shard_of.append(dict(zip(placed.doc_id, placed.shard)))
    # A ninth of the bytes must move to the ninth shard.
    for before, after, share in ((*shard_of[:2], 0.05), (*shard_of[1:], 0.14)):
        moved = sum(rows[k][1] for k, s in before.items() if after[k] != s)
        assert moved < share * sum(rows[k][1] for k in before)
    none = more_rows.limit(0).withColumn("virtual_slot", sharding.slot_of("doc_id"))
    assert sharding.place(none, sharding.next_map(none, f"{scratch}/none", 3), ["doc_id"]).count() == 0


def test_packing_places_every_token_once(spark):
    texts = ["Don't stop 123, said É. Straße!", None, "", "word " * 5000, "é <|endoftext|> İ  x", "ΟΔΟΣ 'S it's"]
    texts += [" ".join(f"w{k * j}" for k in range(j * 7)) for j in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    pieces = packing.cut_documents(docs, TOKENIZER).cache()
    packed = packing.pack(pieces).toPandas()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = {k: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for k, t in enumerate(texts)}
    got = collections.defaultdict(list)
    for r in packed.sort_values(["doc_id", "start"]).itertuples():
        assert r.start == len(got[r.doc_id]) and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        got[r.doc_id] += list(r.ids)
    assert got == expected
    for _, s in packed.sort_values("offset").groupby("sequence_id"):
        assert s.length.sum() <= 2048 and (s.offset == s.length.cumsum() - s.length).all()
    assert packed.sequence_id.nunique() <= math.ceil(packed.length.sum() / 2048) + 1
    assert packing.pack(pieces.limit(0)).count() == 0


def test_packed_sequences_hold_their_tokens(spark):
    texts = ["one two three", "word " * 3000, None, "one two three", "Straße"]
    docs = spark.createDataFrame([(k % 3, t) for k, t in enumerate(texts)], SCHEMA)
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = collections.Counter()
    for k, t in enumerate(texts):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
        expected.update((k % 3, a, tuple(ids[a : a + 2048])) for a in range(0, len(ids), 2048))
    assert collections.Counter((r.doc_id, r.start, tuple(r.ids)) for r in packed) == expected
    taken = [(r.sequence_id, r.offset + i) for r in packed for i in range(r.length)]
    assert len(set(taken)) == len(taken) and max(at for _, at in taken) < 2048


def test_leaks_with_edits(spark):
    r = random.Random(5)
    item = " ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(40))
    edited = item[:50] + "XY" + item[53:120] + item[123:]
    other = " ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(400))
    rows = [(1, f"{other} {item} end"), (2, other), (3, f"É {edited.upper()}"), (4, None), (5, item.replace(" ", " \n ")), (6, item[: len(item) // 2])]
    benchmark = spark.createDataFrame([(7, item), (8, "short"), (9, None)], "item_id long, text string")
    docs = spark.createDataFrame(rows, SCHEMA)
    for block in (decontamination.BLOCK_BYTES, 1):
        got = {x.doc_id: x for x in decontamination.find_leaks(docs, benchmark, block_bytes=block).collect()}
        assert set(got) == {1, 3, 5} and got[1].edits == 0 and 0 < got[3].edits <= len(item) // 16
        assert rows[0][1].encode()[got[1].start : got[1].end].decode() == item
        assert {x.doc_id for x in decontamination.without_leaks(docs, decontamination.find_leaks(docs, benchmark)).collect()} == {2, 4, 6}


def test_short_benchmark_items_are_found_as_they_are(spark):
    rows = [
        (1, "He asked: WHAT  is\n2+2? Nobody knew."), (2, "what is 2+25"), (3, "somewhat is 2+2?"), (4, "what is"), (5, "2+2?"),
        (6, None), (7, "é what is 2+2?what"), (8, "Où est-il"), (9, "où est-ilé"), (10, ""),
    ]
    items = [(1, "What is 2+2?"), (2, "où est-il"), (3, " "), (4, "what is 2+2?"), (5, "a longer item that no text holds, " * 3)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for kept in (items, items[:4]):
        benchmark = spark.createDataFrame(kept, "item_id long, text string")
        found = decontamination.find_leaks(docs.coalesce(1), benchmark).collect()
        assert sorted((x.doc_id, x.item_id) for x in found) == [(1, 1), (1, 4), (7, 1), (7, 4), (8, 2)]
        assert {rows[0][1].encode()[x.start : x.end] for x in found if x.doc_id == 1} == {b"WHAT  is\n2+2?"}
        assert decontamination.find_leaks(docs.limit(0), benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_language_model_base_and_gain(spark):
    r = random.Random(1)
    follow = {w: r.choice("abcdefgh") * 3 for w in (c * 3 for c in "abcdefgh")}
    texts = []
    for _ in range(300):
        w = ["aaa"]
        while len(w) < 60:
            w.append(follow[w[-1]] if r.random() < 0.8 else r.choice("abcdefgh") * 3)
        texts.append(" ".join(w))
    rows = list(enumerate([*texts, None, "", "never seen words"]))
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("held_out", maxent.is_held_out())
    train = docs.where(~F.col("held_out"))
    counts = maxent.count_words(train).cache()
    unigrams = maxent.summarise(counts, common=4)
    assert len(unigrams.word) <= 4
    got = maxent.score(docs, counts, unigrams, maxent.train(train, unigrams)).toPandas()
    seen = collections.Counter()
    for doc, text in rows:
        if zlib.crc32(str(doc).encode()) % 5 != 1:
            seen.update([*(text or "").split(), "\n"])
    total, distinct = sum(seen.values()), len(seen)
    for x in got.itertuples():
        words = [*(rows[x.doc_id][1] or "").split(), "\n"]
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert abs(base - x.base_score) < 1e-6 and x.n_tokens == len(words) and x.n_known == sum(seen[w] > 0 for w in words)
    held = got[got.held_out]
    assert ((held.score - held.base_score).sum() / held.n_tokens.sum()) > 0.1


def test_language_model_learns_words_within_their_class(spark):
    # Made-up words with one ending share a class, so the class alone can't tell which one follows.
    r = random.Random(2)
    words = [f"{a}{b}ing" for a in "bcdfghjk" for b in "aeio"]
    follow = dict(zip(words, r.sample(words, len(words))))
    texts = []
    for _ in range(400):
        w = [r.choice(words)]
        while len(w) < 50:
            w.append(follow[w[-1]] if r.random() < 0.9 else r.choice(words))
        texts.append(" ".join(w))
    docs = spark.createDataFrame([(k, t, 1, 2) for k, t in enumerate(texts)], SCHEMA + ", common int, row int")
    counts = maxent.count_words(docs).cache()
    unigrams = maxent.summarise(counts)
    assert len(unigrams.member_word) == maxent.MEMBERS - 1 and np.allclose(unigrams.member_share.sum(axis=1), 1)
    models = maxent.train(docs, unigrams)
    got = maxent.score(docs, counts, unigrams, models).toPandas()
    by_class = maxent.score(docs, counts, unigrams, (models[0], maxent.Softmax(models[1].shares, models[1].weights * 0))).toPandas()
    assert (got.score.sum() - by_class.score.sum()) / got.n_tokens.sum() > 0.1
    assert (got.common == 1).all() and (got.row == 2).all()
    none = docs.limit(0)
    counts = maxent.count_words(none)
    unigrams = maxent.summarise(counts)
    assert maxent.score(none, counts, unigrams, maxent.train(none, unigrams)).count() == 0


def test_co_training_on_held_out_labels(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    known = labels.where("doc_id % 3 > 0")
    scored = quality_classifier.score(docs, quality_classifier.train(docs, known))
    assert scored.count() == docs.count()
    test = scored.join(labels.where("doc_id % 3 = 0"), "doc_id").toPandas()
    assert (test.kept == ((test.quality == 1) & (test.toxic == 0))).mean() > 0.85
    with pytest.raises(ValueError):
        quality_classifier.train(docs, known.where("quality = 1 AND toxic = 0"))
    assert quality_classifier.score(docs.limit(3), quality_classifier.train(docs, labels.limit(0))).where("kept").count() == 3


def test_unlabelled_documents_teach_the_other_view(spark):
    # Made-up documents: the labelled ones use "plain" and "spam", most others only words that no
    # labelled one has. Their source tells which kind they are.
    r = random.Random(4)
    rows, marks = [], []
    for k in range(900):
        good = k % 2
        known = k < 200
        word = ("spam", "plain")[good] if known else ("zyx", "wvu")[good]
        text = " ".join([word] * 3 + r.choices("abcdefgh", k=20))
        rows.append((k, None if k == 899 else text, ("farm", "press")[good], 7, 0))
        marks += [(k, good, 0)] * known
    docs = spark.createDataFrame(rows + rows[:5], SCHEMA + ", source string, is_good int, score int").repartition(4)
    labels = spark.createDataFrame(marks + [(None, 1, 0), (3, None, None)], "doc_id long, quality int, toxic int")
    right = {}
    for rounds in (0, 2):
        model = quality_classifier.train(docs, labels, rounds=rounds)
        got = quality_classifier.score(docs, model).where("doc_id >= 200 AND text IS NOT NULL").toPandas()
        assert (got.is_good == 7).all()
        right[rounds] = ((got.text_score >= 0.5) == (got.doc_id % 2 == 1)).mean()
    assert right[0] < 0.7 and right[2] > 0.95
    assert quality_classifier.score(docs.limit(0), model).count() == 0
