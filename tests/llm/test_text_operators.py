import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from auditlens.llm import chats, fingerprints, language, mixing, model_scores, near_duplicates, passages, quality_rules, sharding, successors
from rows import SCHEMA, documents, text


def words(value):
    return re.findall(r"[^\x20\x09-\x0D]+", value or "")


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_passages_match_brute_force(spark):
    docs = documents(spark)
    found = by_id(passages.remove_repeated_passages(docs.withColumn("window", F.lit(1))))
    owner = {}
    texts = {row["doc_id"]: words(row["text"]) for row in docs.orderBy("doc_id").collect()}
    for key, tokens in sorted(texts.items()):
        for at in range(len(tokens) - 12):
            owner.setdefault(tuple(tokens[at : at + 13]), key)
    for key, tokens in texts.items():
        gone = {k for at in range(len(tokens) - 12) if owner[tuple(tokens[at : at + 13])] < key for k in range(at, at + 13)}
        assert found[key]["n_removed"] == len(gone)
        assert words(found[key]["text"]) == [w for k, w in enumerate(tokens) if k not in gone]
    assert found[31]["n_removed"] == 30 and found[20]["n_removed"] == len(texts[20])
    assert found[40]["text"] is None and found[1]["window"] == 1


def test_a_passage_of_very_many_documents_is_found(spark):
    shared = text(99, 20)
    docs = spark.createDataFrame([(n, f"{text(1000 + n, 5)} {shared}") for n in range(512)], "doc_id long, text string").coalesce(1)
    found = by_id(passages.remove_repeated_passages(docs))
    assert found[0]["n_removed"] == 0 and all(found[n]["n_removed"] >= 20 for n in range(1, 512))


def test_near_duplicates_match_brute_force(spark):
    base = text(7, 120)
    changed = base.split()
    changed[60] = "changed"
    extra = [(100 + k, t, "en", "s0", 1) for k, t in enumerate([base, " ".join(changed), base + " more", text(8, 120), "ONE"])]
    docs = documents(spark, extra)
    found = by_id(near_duplicates.group_near_duplicates(docs, width=3, percent=85))
    sets = {}
    for row in docs.collect():
        tokens = words(re.sub("[A-Z]", lambda m: m.group().lower(), row["text"] or ""))
        sets[row["doc_id"]] = {tuple(tokens[k : k + 3]) for k in range(max(1, len(tokens) - 2))} if tokens else set()
    root = {key: key for key in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert {k: (r["n_shingles"], r["component_id"], r["kept"]) for k, r in found.items()} == {
        k: (len(s), root[k], root[k] == k) for k, s in sets.items()
    }
    assert found[101]["component_id"] == 100 and found[104]["component_id"] == 43


def test_light_edits_are_found_among_many_heavy_ones(spark):
    # Made-up texts: one template of 300 words; 5% are replaced in 2,000 copies, 1% in ten.
    light = range(1000, 1010)
    random_ = np.random.default_rng(1)
    same = random_.random((2010, 300)) >= np.where(np.isin(np.arange(2010), light), 0.01, 0.05)[:, None]
    rows = [(k, " ".join(f"w{i}" if s else f"x{k}.{i}" for i, s in enumerate(row)), "en", "s", 1) for k, row in enumerate(same)]
    found = by_id(near_duplicates.group_near_duplicates(spark.createDataFrame(rows, SCHEMA), width=3, percent=80))
    # New words are all different, so two texts share the runs of three words that neither changed.
    runs = (same[:, :-2] & same[:, 1:-1] & same[:, 2:]).astype(np.float32)
    shared = runs @ runs.T
    links = np.argwhere(100 * shared >= 80 * (2 * 298 - shared))
    root = np.arange(2010)
    while (root[links[:, 0]] != root[links[:, 1]]).any():
        np.minimum.at(root, links[:, 0], root[links[:, 1]])
    assert len(set(root[light])) < 5
    assert [found[k]["component_id"] for k in range(2010)] == root.tolist()


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(100, 200), (150, 200)], "low long, high long")
    assert {(r["id"], r["root"]) for r in near_duplicates.components(links).collect()} == {(k, 1) for k in range(2, 41)} | {(150, 100), (200, 100)}


def test_shards_are_level_and_gapless(spark):
    rows = spark.range(1000).selectExpr("id as doc_id", "1 as _row_kept").union(spark.range(5).selectExpr("cast(null as long)", "2"))
    placed = sharding.assign_shards(rows, "doc_id", 24).collect()
    sizes = Counter(r["shard"] for r in placed)
    assert len(placed) == 1005 and len(sizes) == 24 and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r["slot"] for r in placed if r["shard"] == shard) == list(range(size))
    before, after = (
        {r["doc_id"]: r["shard"] for r in sharding.assign_shards(rows, "doc_id", n, slack=0.25).collect()} for n in (10, 11)
    )
    assert sum(before[k] != after[k] for k in before) < 350


def test_mixture_meets_its_targets(spark):
    docs = documents(spark).withColumn("size", mixing.word_count(F.col("text")))
    mixed = mixing.mix_sources(docs)
    rows = mixed.collect()
    taken, sizes, targets = Counter(), Counter(), {}
    for r in rows:
        taken[r["source"]] += r["taken"]
        sizes[r["source"]] += r["size"]
        targets[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), [5, 2, 1, 5, 2, 1], strict=False))
    want, left = {}, 1.5 * sum(sizes.values())
    while True:
        open_ = [s for s in sizes if s not in want]
        level = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        over = [s for s in open_ if level[s] > 2 * sizes[s]]
        if not over:
            want |= level
            break
        for s in over:
            want[s] = 2 * sizes[s]
            left -= want[s]
    assert targets == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)
    written = mixing.take_words(mixed).groupBy("doc_id").agg(F.sum(mixing.word_count(F.col("text"))).alias("n"))
    assert {r["doc_id"]: r["n"] for r in written.collect()} == {r["doc_id"]: r["taken"] for r in rows if r["taken"]}


def test_text_statistics_match_brute_force(spark):
    line = text(3, 9)
    odd = [(60, f"{line}\n{line}\n \n{line} x", "en", "s", 1), (61, "a b " * 30, "en", "s", 1), (62, "# | <b>$ %", "en", "s", 1)]
    docs = documents(spark, odd)
    for r in quality_rules.text_statistics(docs).collect():
        tokens, whole = words(r["text"]), r["text"] or ""
        windows = Counter(tuple(tokens[k : k + 8]) for k in range(len(tokens) - 7))
        repeated = {k + i for k in range(len(tokens) - 7) if windows[tuple(tokens[k : k + 8])] > 1 for i in range(8)}
        lines = [x for x in whole.split("\n") if words(x)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(tokens), sum(map(len, tokens)), len(re.findall(r"[#*$%&|<>]", whole)), len(lines) - len(set(lines)), len(repeated)
        )


def test_rules_are_learned_from_labels(spark):
    rows = [(k, " ".join(w + ("###" if k % 4 == 0 else "") for w in text(k, 40).split()), "en", "s", 1) for k in range(200)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(k, int(k % 4 != 0)) for k in range(0, 120)], "doc_id long, quality int")
    found = by_id(quality_rules.apply_quality_rules(docs, labels))
    assert all(found[k]["kept"] == (k % 4 != 0) for k in range(200))
    assert by_id(quality_rules.apply_quality_rules(docs, labels.limit(0)))[0]["kept"]


def test_fingerprints_tell_edits_from_other_texts(spark):
    # 60 of 600 invented terms each, so that two texts share few of them.
    terms = lambda k: " ".join(f"term{x}" for x in random.Random(k).sample(range(600), 60))
    rows = [(k, terms(k), "en", "s", 1) for k in range(60)]
    rows += [(90, rows[0][1], "en", "s", 1), (91, None, "en", "s", 1), (92, rows[1][1] + " edited", "en", "s", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    lexicon = fingerprints.build_lexicon(docs, band=(0.02, 0.5)).scalar()
    found = by_id(fingerprints.add_fingerprint(docs, "text", lexicon, "numbers"))
    alike = lambda a, b: sum(x == y != 0 for x, y in zip(found[a]["numbers"], found[b]["numbers"], strict=True))
    assert found[0]["numbers"] == found[90]["numbers"] and not any(found[91]["numbers"])
    assert alike(1, 92) > 5 * max(1, alike(1, 2))


def test_successors_wrap_around(spark):
    keys = spark.createDataFrame([(k,) for k in (5, -3, 12, 7)], "doc_id long")
    assert {r["doc_id"]: r["next_key"] for r in successors.link_successors(keys).collect()} == {-3: 5, 5: 7, 7: 12, 12: -3}


def test_languages_are_told_apart_word_by_word(spark):
    # Two made-up languages with their own endings.
    other = lambda seed, n: " ".join("zu" + w[::-1] + "ka" for w in text(seed, n).split())
    rows = [(k, text(k, 50) if k % 2 else other(k, 50), "aa" if k % 2 else "bb", "s", 1) for k in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language.train(docs.where("doc_id < 40"))
    odd = [(100, None, None, None, None), (101, "12 !", None, None, None), (102, f"{text(200, 30)} {other(201, 10)}", None, None, None)]
    found = by_id(language.identify(docs.drop("lang").unionByName(spark.createDataFrame(odd, SCHEMA).drop("lang")), model))
    assert all(found[k]["lang_pred"] == ("aa" if k % 2 else "bb") for k in range(60))
    assert found[100]["lang_pred"] == found[101]["lang_pred"] == "und"
    assert found[102]["lang_pred"] == "aa" and 0.65 < found[102]["score"] < 0.85


def test_copies_do_not_fill_the_language_sample(spark):
    docs = spark.createDataFrame([(k, text(k % 15, 20), "en", "s", 1) for k in range(450)], SCHEMA)
    sample = language.sample_texts(docs, "text", "lang", documents=10, words=50)["en"]
    assert len({" ".join(x) for x in sample}) == len(sample) == 10


def test_scores_prefer_texts_like_the_target(spark):
    rows = [(k, text(k, 40) if k % 2 else " ".join(reversed("abcdefghij" * 4)), "en", "s", 1) for k in range(40)] + [(99, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = by_id(model_scores.score_documents(docs, docs.where("doc_id % 2 = 1 and doc_id < 20").select("doc_id")))
    assert found[99]["score"] is None and found[99]["n_words"] == 0
    assert max(found[k]["score"] for k in range(1, 40, 2)) < min(found[k]["score"] for k in range(0, 40, 2))


def test_words_beyond_the_frequent_ones_count_each_for_itself(spark):
    common = " ".join(f"w{n}" for n in range(model_scores.VOCABULARY))
    docs = spark.createDataFrame([(k, f"{common} {'Beta' if k % 2 else 'alpha'}") for k in range(30)], "doc_id long, text string")
    found = by_id(model_scores.score_documents(docs, docs.where("doc_id % 2 = 1 and doc_id < 20").select("doc_id")))
    # 5 of each are expected in the ten wanted texts; 10 and 0 occur there, and 20 are added to each number.
    assert abs((found[22]["score"] - found[21]["score"]) * found[21]["n_words"] - math.log(30 / 20)) < 1e-4


def test_only_maximal_conversations_stay(spark):
    # Made-up chat turns.
    full = [("user", "hi"), ("assistant", "hello"), ("user", "bye"), ("assistant", None)]
    chats_ = {1: full[:2], 2: full, 3: full[:3], 4: full, 5: [("user", "hi"), ("assistant", "other")], 6: full[1:3]}
    rows = [(k, 10 * at, role, said) for k, turns in chats_.items() for at, (role, said) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = chats.render_conversations(turns.withColumn("position", F.lit(1))).collect()
    assert {r["conv_id"]: r["n_turns"] for r in found} == {2: 4, 5: 2, 6: 2}
    shown = "".join(r["rendered"] for r in sorted(found, key=lambda r: r["turn"]) if r["conv_id"] == 5)
    assert shown == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nother<|im_end|>\n"


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    results = [
        passages.remove_repeated_passages(docs),
        near_duplicates.group_near_duplicates(docs),
        sharding.assign_shards(docs, "doc_id", 3),
        mixing.mix_sources(docs.withColumn("size", F.lit(1))),
        quality_rules.apply_quality_rules(docs, labels),
        language.identify(docs, language.train(docs)),
        model_scores.score_documents(docs, labels),
        chats.render_conversations(turns),
        fingerprints.add_fingerprint(docs, "text", fingerprints.build_lexicon(docs).scalar(), "numbers"),
        successors.link_successors(docs.select("doc_id")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_digest_of_kept_words_is_stable(spark):
    docs = documents(spark)
    runs = [passages.remove_repeated_passages(docs.repartition(n)).select("doc_id", "text").collect() for n in (1, 5)]
    digests = [hashlib.sha256(repr(sorted((r["doc_id"], r["text"]) for r in run)).encode()).hexdigest() for run in runs]
    assert digests[0] == digests[1]


def test_near_duplicates_find_few_like_texts_among_many_less_alike(spark):
    """Copies of one template: a few lightly edited, most so heavily that they are no links."""
    chooser = random.Random(5)
    vocabulary = [f"w{n}" for n in range(5000)]
    edited = lambda words, share: [chooser.choice(vocabulary) if chooser.random() < share else w for w in words]
    template = edited([""] * 400, 1)
    texts = [edited(template, 0.01) for _ in range(12)] + [edited(template, 0.05) for _ in range(900)]
    chooser.shuffle(texts)
    sets = [{tuple(t[k : k + 3]) for k in range(len(t) - 2)} for t in texts]
    group = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(texts)], "doc_id long, text string")
    found = by_id(near_duplicates.group_near_duplicates(docs, width=3, percent=85))
    joined = len(texts) - len(set(group))
    assert joined >= 10
    assert len(texts) - len({row["component_id"] for row in found.values()}) >= 0.9 * joined
    assert all(group[key] == group[row["component_id"]] for key, row in found.items())
