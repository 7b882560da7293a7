"""Source comparison, search and token counts against plain Python on small tables."""

import collections
import math
import os
import random
import re
import string
from pathlib import Path

import pytest
from rows import WORDS, documents
from tokenizers import Tokenizer

from auditlens.llm import jobs
from auditlens.llm.divergence import compare_sources
from auditlens.llm.search import search
from auditlens.llm.token_counts import count_tokens

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def found_terms(pattern, text):
    return [term.translate(LOWER) for term in re.findall(pattern, text or "")]


def expected_comparison(rows, least, top):
    """Every probability of every kept term, written out in full."""
    counts, in_docs, sources = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter), {}
    for text, lang, source in rows:
        terms = found_terms(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        sources.setdefault(lang or "", set()).add(source or "")
        counts[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    result = []
    for lang, names in sources.items():
        kept = [term for term, n in in_docs[lang].items() if n >= least]

        def shares(count):
            total = sum(count[term] for term in kept) + 5 * len(kept)
            return {term: 1 + 1_000_000_000 * (count[term] + 5) // total for term in kept}

        own = {name: shares(counts[lang, name]) for name in names}
        whole = shares(sum((counts[lang, name] for name in names), collections.Counter()))
        for name, p in own.items():
            far = [(-sum(abs(p[t] - own[other][t]) for t in kept), other.encode()) for other in names - {name}]
            marks = [(whole[t] - p[t], t.encode()) for t in kept if counts[lang, name][t] and p[t] > whole[t]]
            for part, items in (("pair", sorted(far)), ("term", sorted(marks)[:top])):
                result += [(lang, name, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(result)


def expected_search(docs, queries, k):
    pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    counted = [(key, collections.Counter(found_terms(pattern, text))) for key, text in docs]
    with_terms, words = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    in_docs = collections.Counter(term for _, c in counted for term in c)
    result = []
    for query, text in queries:
        scores = []
        for key, count in counted:
            score = 0
            for term in found_terms(pattern, text):
                if count[term]:
                    length = 25 + 75 * sum(count.values()) * with_terms // words
                    weight = math.floor(1000 * math.log((2 * with_terms + 2) / (2 * in_docs[term] + 1)))
                    score += weight * (1_000_000_000 * count[term] // (1000 * count[term] + 8 * length))
            if score and key is not None:
                scores.append((-score, key))
        result += [(query, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(result)


def random_texts(count, seed=1):
    """Texts whose words have very different frequencies, with copies in between."""
    chooser = random.Random(seed)
    vocabulary = [a + b for a in WORDS for b in ("", "A", "é", "9", "Ы")]
    weights = [1 / (n + 1) for n in range(len(vocabulary))]
    texts = [", ".join(chooser.choices(vocabulary, weights, k=chooser.randint(1, 60))) for _ in range(count)]
    return [texts[n // 7] if n % 3 else texts[n] for n in range(count)]


def test_sources_are_compared_over_all_kept_terms(spark):
    chooser = random.Random(3)
    rows = [(text, chooser.choice(["en", "fr", None]), chooser.choice(["a", "b", "é", None])) for text in random_texts(300)]
    rows += [("only here", "it", "a"), (None, "it", "b"), ("", "", "z"), ("1 2 3", "en", "no terms")] + [("same text again", "en", "b")] * 50
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "text string, lang string, source string, docs long, term long")
    got = sorted(map(tuple, compare_sources(docs, least_docs=20, top=7).collect()))
    assert got == expected_comparison(rows, 20, 7)
    assert compare_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("k", [1, 4, 500])
def test_search_finds_the_best_documents_exactly(spark, k):
    docs = list(enumerate(random_texts(400, 5))) + [(900, None), (901, ""), (None, "stone"), (903, "stone " * 5000), (904, "River-river")]
    queries = [(n, text) for n, text in enumerate(random_texts(15, 8))] + [(50, None), (51, "?!"), (52, "unseen"), (53, "river river the"), (None, "stone")]
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(queries, "item_id long, text string")
    got = [tuple(row) for row in search(*tables, k=k).collect()]
    assert sorted(got, key=str) == sorted(expected_search(docs, queries[:-1], k) + [(None, *row[1:]) for row in expected_search(docs, [(0, "stone")], k)], key=str)


def test_search_in_blocks_of_queries_and_of_nothing(spark, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(random_texts(60))), "doc_id long, text string")
    queries = spark.createDataFrame(list(enumerate(random_texts(9, 2))), "item_id long, text string")
    whole = sorted(map(tuple, search(docs, queries).collect()))
    monkeypatch.setattr("auditlens.llm.search.QUERY_BLOCK", 300)
    assert sorted(map(tuple, search(docs, queries).collect())) == whole
    assert search(docs.limit(0), queries).count() == search(docs, queries.limit(0)).count() == 0


def test_token_counts_equal_the_library(spark):
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Special strings, long runs and rare blanks, made up for the test.
    odd = ["a<|endoftext|> b  <|endoftext|>", " " * 9000 + "x", "ab" * 50_000, "\x1c \x85  x \n\n y", "we'LL it's", "字\U0001F600é" * 300, "", None]
    docs = documents(spark, [(100 + n, text, None, None, None) for n, text in enumerate(odd)])
    library = Tokenizer.from_file(str(path))
    want = {row.doc_id: len(library.encode(row.text or "", add_special_tokens=False).ids) for row in docs.collect()}
    counted = count_tokens(docs.withColumn("n_tokens", docs.doc_id), path.read_text())
    assert {row.doc_id: row.n_tokens for row in counted.collect()} == want
    assert "text" not in counted.columns and count_tokens(docs.limit(0), path.read_text()).count() == 0


def test_jobs_over_a_folder(spark, scratch):
    docs = documents(spark)
    docs.write.parquet(f"{scratch}/documents.parquet")
    queries = [(1, "the stone bridge"), (2, "nothingness")]
    spark.createDataFrame(queries, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = docs.collect()
    counts = {row.doc_id: row for row in jobs.token_counts(spark, scratch, limit=50).collect()}
    assert all(counts[row.doc_id].n_bytes == len((row.text or "").encode()) for row in rows)
    assert all(row.over_limit == (row.n_tokens > 50) for row in counts.values()) and len(counts) == len(rows)
    assert sorted(map(tuple, jobs.benchmark_matches(spark, scratch).collect())) == expected_search([(r.doc_id, r.text) for r in rows], queries, 10)
    want = expected_comparison([(r.text, r.lang, r.source) for r in rows], 30, 50)
    assert sorted(map(tuple, jobs.source_divergence(spark, scratch).collect())) == want
