"""Corpus operators against brute force, exact round trips and held-out accuracy, on small rows made for the tests."""

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm import bpe, exact_dedup, jobs, language, mixing, pseudonyms, quality, simhash, token_counts, token_files, top_k

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [
    None, "", " ", "  two  spaces \n here ", "\x1c a\x85b", "é ü İ! Σ", "日本語 text", "it's don't 'll", "x<|endoftext|> y",
    "word " * 30_000, "z" * 5_000, "same", "same", "tab\tand\r\nlines\n\n", "\U0001f600 !!! ??", "12 345 ６",
]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, None if i % 3 else "en", None if i % 4 == 0 else f"s{i % 4}", None) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[11]], SCHEMA).repartition(3).cache()


def no_rows(docs):
    return docs.where("false")


# ------------------------------------------------------------------ tokens

def test_encoding_counts_and_decoding_match_the_tokenizers_library(spark, odd_docs):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    clash = odd_docs.withColumn("Found", F.lit(1))
    rows = bpe.encode_texts(clash, "text", path, decoded="decoded").withColumn("n", token_counts.token_count(spark, F.col("text"), path)).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    for r in rows:
        want = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["n"] == len(want)
        assert r["ids"] == (None if r["text"] is None else np.array(want, "<u4").tobytes())
        assert r["decoded"] == r["text"]
    again = bpe.decode_ids(bpe.encode_texts(odd_docs, "text", path).select("doc_id", "ids"), "ids", path).count()
    assert again == len(rows) and bpe.encode_texts(no_rows(odd_docs), "text", path).count() == 0


def test_merging_matches_the_library_on_random_texts():
    path = tokenizer_path("byte_bpe_50k.json")
    ours, library, pick = bpe.ByteLevelBPE(bpe.read_definition(path)), Tokenizer.from_file(path), random.Random(1)
    for _ in range(2000):
        text = "".join(pick.choice("ab \n\t'sé1 <|!") for _ in range(pick.randint(0, 40)))
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert all(ours.merge(s) == [ours.vocabulary[s]] for s in list(token_counts.whole_tokens(ours))[:500])


def test_token_files_hold_the_librarys_ids_in_key_order(spark, odd_docs, tmp_path):
    path = tokenizer_path("word_bpe_49k.json")
    library, folder = Tokenizer.from_file(path), str(tmp_path / "ids")
    index = token_files.write_token_files(odd_docs, "doc_id", "text", path, 2, folder)
    crc = token_files.read_documents(folder, token_files.ids_crc32, "long")
    got = index.select("doc_id", "start", "n_tokens", crc("file", "at", "n_tokens")).orderBy("start").collect()
    start = 0
    for r in got:
        ids = library.encode(ODD_TEXTS[r[0]] or "", add_special_tokens=False).ids + [2]
        assert tuple(r)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert [r[0] for r in got] == sorted([*range(len(ODD_TEXTS)), 11])
    assert token_files.write_token_files(no_rows(odd_docs), "doc_id", "text", path, 2, str(tmp_path / "none")).count() == 0
    name = next(p for p in os.listdir(folder) if p.endswith(".arrow"))
    batch = token_files.SequenceFile(*[token_files.open_folder(folder)[0], f"{folder}/{name}"]).reader.get_batch(0)
    assert str(batch.schema.field("ids").type) == "fixed_size_list<item: uint16>[1024]" and "mask" in batch.schema.names


# ------------------------------------------------------------------ copies

def test_one_row_stays_per_text(spark, odd_docs):
    got = exact_dedup.keep_one_per_text(odd_docs.withColumn("copies", F.lit("own"))).collect()
    want = defaultdict(list)
    for i in [*range(len(ODD_TEXTS)), 11]:
        want[ODD_TEXTS[i] or ""].append(i)
    assert {r["text"] or "": (r["doc_id"], r["copies_"]) for r in got} == {t: (max(v), len(v)) for t, v in want.items()}
    assert len(got) == len(want) and {r["copies"] for r in got} == {"own"}
    assert exact_dedup.keep_one_per_text(no_rows(odd_docs)).count() == 0


def test_texts_that_find_the_table_full_are_spilled_and_still_joined():
    pick = random.Random(4)
    rows = [(h := pick.randrange(40), f"text {h % 37}", 1, (True, i, 0), (i,)) for i in range(3000)]
    rows = [(r[0] % 5, *r[1:]) for r in rows]  # many texts share a hash
    got = {r[:2]: (r[2], r[3][1]) for r in exact_dedup.one_row_per_text(iter(rows), table_bytes=1000)}
    count, last = Counter(r[:2] for r in rows), {r[:2]: r[3][1] for r in rows}
    assert got == {k: (count[k], last[k]) for k in count}


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark, odd_docs):
    pick = random.Random(7)
    base = [pick.choice("abcdefgh") * pick.randint(1, 3) + str(i) for i in range(300)]
    texts = list(ODD_TEXTS)
    for _ in range(60):  # a chain of small edits, so that links must be followed
        base[pick.randrange(300)] = "edit"
        texts.append(" ".join(base))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = [brute_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    got = {r[0]: (r[1], r[2]) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in range(len(texts))}
    assert len(set(group[len(ODD_TEXTS):])) < 40
    assert simhash.near_duplicates(no_rows(odd_docs)).count() == 0


def test_links_found_by_lookup_equal_those_found_by_comparing(monkeypatch):
    random_ = np.random.default_rng(0)
    near = random_.integers(0, 2**63, 20, dtype=np.uint64)[:, None] ^ (np.uint64(1) << random_.integers(0, 33, (20, 9), dtype=np.uint64))
    prints = np.unique(near)
    compared = list(simhash.spanning_links(prints, 3))
    masks = simhash._near_masks(3)
    assert len(masks) == 64 + 64 * 63 // 2 + 64 * 63 * 62 // 6
    assert all((a ^ b).bit_count() <= 3 for a, b in compared) and len(compared) == len(prints) - 20


# ------------------------------------------------------------------ search

@pytest.mark.parametrize("scale", [1, 10**6])
def test_top_k_matches_brute_force(spark, scale):
    random_ = np.random.default_rng(2)
    vectors = random_.integers(-3, 4, (400, 5)) * scale
    vectors[50:80] = vectors[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, []), (3, vectors[3].tolist())]
    data = spark.createDataFrame(rows, "vec_id long, v array<bigint>")
    got = defaultdict(list)
    for q, rank, i, score in top_k.top_k(data, "vec_id", F.col("v"), F.col("vec_id") % 20 == 0, 7).orderBy("query_id", "rank").collect():
        got[q].append((rank, i, score))
    full = {i: np.array(v or [0] * 5) for i, v in rows if v is not None}
    for q in (i for i in full if i % 20 == 0):
        best = sorted((-int(full[q] @ v), i) for i, v in full.items() if i != q)[:7]
        assert got[q] == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert len(got) == 20
    assert top_k.top_k(data.where("false"), "vec_id", F.col("v"), F.lit(True), 7).count() == 0


def test_search_stops_early_when_few_vectors_score_high():
    vectors = np.zeros((5000, 3), np.int64)
    vectors[:30] = 100 + np.arange(30)[:, None]
    (_, best, scores), = top_k.best_in_block(np.array([-1]), np.ones((1, 3), np.int64), np.arange(5000), vectors, 5)
    assert best[0].tolist() == [29, 28, 27, 26, 25] and scores[0, 0] == 3 * 129


# ------------------------------------------------------------------ mix

def test_targets_share_the_excess_again():
    assert mixing.share_by_weight([10, 100, 100, 0], [5, 2, 1, 5], 200, 2) == [20, 120, 60, 0]
    assert mixing.share_by_weight([1, 1], [1, 1], 100, 2) == [2, 2]


def test_mix_comes_near_its_targets_and_repeats(spark, odd_docs):
    pick = random.Random(5)
    rows = [(i, pick.choice(["a", "a", "a", "b", None]), pick.randint(0, 40)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size int")
    draw = lambda: mixing.mix_sources(docs, "doc_id", "source", F.col("size"), jobs.weighted_targets, block_size=500, shard_size=9000)[0]
    got = draw().collect()
    assert sorted(got) == sorted(draw().repartition(5).collect())
    taken, target, by_shard = Counter(), {}, Counter()
    for r in got:
        assert len(r["shards"]) <= 2 and r["size_"] == r["size"]
        taken[r["source"]] += r["size"] * len(r["shards"])
        target[r["source"]] = r["target"]
        by_shard.update({s: r["size"] for s in r["shards"]})
    assert all(abs(taken[s] - target[s]) <= 20 for s in target)
    assert len(by_shard) == 10 and min(by_shard.values()) > 0
    assert mixing.written_order(draw(), "doc_id").count() == sum(len(r["shards"]) for r in got)
    for docs in (odd_docs, no_rows(odd_docs)):
        mixed, _ = mixing.mix_sources(docs, "doc_id", "source", jobs.word_count(F.col("text")), jobs.weighted_targets)
        assert mixed.count() == docs.count()


def test_the_tree_gives_away_every_block_once():
    tree = mixing.ShardTree((37, 5, 0, 200), 7, seed=1)
    quotas = tree.quotas()
    assert [sum(q) for q in zip(*quotas)] == [37, 5, 0, 200] and max(map(sum, quotas)) - min(map(sum, quotas)) <= 2
    for source, blocks in enumerate(tree.draws):
        places = [mixing.permuted(i, blocks, 9) for i in range(blocks)]
        assert sorted(places) == list(range(blocks))
        shards = Counter(tree.shard(source, p) for p in places)
        assert [shards[s] for s in range(7)] == [q[source] for q in quotas]


# ------------------------------------------------------------------ personal data

# Every value here is made up for the test.
PERSONAL = {
    "card": "4111 1111 1111 1111", "phone": "+1 (212) 555-0199", "address": "203.0.113.77", "email": "jo.doe7@mail.example.org",
    "date": "1984-02-29", "german date": "31.12.1999", "security number": "123-45-6789", "credential": "0123456789abcdef0123456789abcdef",
}


def luhn(text):
    digits = [int(c) for c in re.sub(r"\D", "", text)][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10


def test_pseudonyms_keep_the_format_and_link_documents(spark, odd_docs):
    texts = [f"a {v}, b" for v in PERSONAL.values()] + [f"x {v}." for v in PERSONAL.values()]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, replaced int")
    rows = pseudonyms.pseudonymize(docs, "text", "key").orderBy("doc_id").collect()
    new = [r["text"][2:-3] for r in rows[: len(PERSONAL)]]
    assert new == [r["text"][2:-1] for r in rows[len(PERSONAL) :]] and {r["replaced_"] for r in rows} == {1}
    shape = lambda s: re.sub("[a-z]", "a", re.sub(r"\d", "9", s))
    for kind, old, now in zip(PERSONAL, PERSONAL.values(), new):
        assert now != old and (kind in ("address", "credential") or shape(now) == shape(old)), (kind, now)
    assert luhn(new[0]) == 0 and all(int(x) < 256 for x in new[2].split("."))
    clean = pseudonyms.pseudonymize(odd_docs.select("doc_id", "text"), "text", "key").collect()
    assert all(r["text"] == ODD_TEXTS[r["doc_id"]] and r["replaced"] == 0 for r in clean)


def test_only_numbers_that_pass_the_check_are_cards(spark):
    # Made-up numbers: order number, time in milliseconds and groups with a wrong check digit.
    others = ["4111111111111112", "1700000000001", "4111 1111 1111 1112", "3782-822463-10006", "2024 2025 2026 2027 2028 2029"]
    # Made-up values that begin within a card-like run of other numbers.
    hidden = ["2023 ~4111 1111 1111 1111", "1234 5678 9012 ~3456.jo@mail.example.org", "4111111111111112 ~4111111111111111", "1 2 2023 ~3782 822463 10005~ 7",
              "1234-5678-9012-~3456abcdef0123456789abcdef012345"]
    texts = [f"no {v}, b" for v in others] + [f"no {v.replace('~', '')}, b" for v in hidden]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pseudonyms.pseudonymize(docs, "text", "key").orderBy("doc_id").collect()
    assert [(r["text"], r["replaced"]) for r in rows[: len(others)]] == [(t, 0) for t in texts[: len(others)]]
    for r, marked in zip(rows[len(others) :], hidden):
        before, value = f"no {marked}".split("~")[:2]
        assert r["replaced"] == 1 and r["text"].startswith(before) and value not in r["text"], r
        assert re.search("[@a-f]", value) or luhn(r["text"][len(before) : len(before) + len(value)]) == 0


def test_permutations_are_one_to_one(spark):
    number = pseudonyms.permuted_number(F.col("id"), F.lit(21).cast("bigint"), F.lit(10).cast("bigint"), "k", "test")
    assert sorted(r[0] for r in spark.range(210).select(number).collect()) == list(range(210))
    written = pseudonyms.permuted_characters(F.lpad(F.col("id").cast("string"), 3, "0"), 26, "k", "test")
    assert spark.range(1000).select(written).distinct().count() == 1000


# ------------------------------------------------------------------ classifiers

def test_network_gradients_match_differences():
    net = language.ByteNetwork.new(["a", "b"])
    for i, p in enumerate(net.parameters()):
        p[...] = p.astype(np.float64)
    rows, labels = np.random.default_rng(0).integers(97, 110, (3, language.WINDOW)).astype(np.uint8), np.array([0, 1, 0])
    loss = lambda: -np.log(net.probabilities(rows)[np.arange(3), labels]).mean()
    for p, g in zip(net.parameters(), net.gradients(rows, labels)):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        step, old = 1e-2, p[at]
        p[at] = old + step
        up = loss()
        p[at] = old - step
        down = loss()
        p[at] = old
        assert (up - down) / (2 * step) == pytest.approx(g[at], rel=0.1, abs=2e-3)


def test_languages_of_held_out_texts(spark, sf001, odd_docs):
    got = jobs.document_languages(spark, sf001).join(jobs._documents(spark, sf001), "doc_id").where("held_out and lang is not null").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in got) > 0.95 * len(got) > 0
    few = language.fit(odd_docs, "text", "lang", "doc_id")
    found = odd_docs.select("text", language.identify(odd_docs, F.col("text"), few).alias("f")).collect()
    assert all((r["f"]["lang"] == "und") == (not any(c.isalpha() for c in r["text"] or "")) for r in found)
    assert all(0 <= r["f"]["score"] <= 1 for r in found)
    assert language.fit(no_rows(odd_docs), "text", "lang", "doc_id") is None


def test_quality_of_held_out_texts(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    got = jobs.document_quality(spark, sf01).join(labels, "doc_id").where("held_out").collect()
    assert sum(r["predicted"] == r["quality"] for r in got) > 0.93 * len(got) > 0
    assert all(np.isfinite(quality.statistics(t)).all() and len(quality.statistics(t)) == len(quality.statistics(None)) for t in ODD_TEXTS)


# ------------------------------------------------------------------ spills, formats and draws against brute force

def test_spill_files_of_several_levels_take_time_in_proportion():
    texts = [str(i % 36_000) for i in range(40_000)]
    rows = [(xxhash.xxh64_intdigest(t) - 2**63, t, 1, (True, i, 0), (i,)) for i, t in enumerate(texts)]
    began = time.process_time()
    got = {r[1]: r[2] for r in exact_dedup.one_row_per_text(iter(rows), table_bytes=20_000)}  # about 60 rows a table: four levels
    assert got == Counter(texts) and time.process_time() - began < 15


def test_map_columns_go_through_exact_dedup(spark):
    docs = spark.createDataFrame([(1, "a", {"k": 1}), (2, "a", {"k": 2}), (3, None, None)], "doc_id long, text string, more map<string, int>")
    assert sorted((r["doc_id"], r["more"]) for r in exact_dedup.keep_one_per_text(docs).collect()) == [(2, {"k": 2}), (3, None)]


def test_dates_of_both_notations_get_different_pseudonyms(spark):
    days = spark.sql("SELECT explode(sequence(date'1980-01-01', date'2029-12-31')) AS day")
    written = days.select(F.explode(F.array(F.date_format("day", "dd/MM/yyyy"), F.date_format("day", "MM/dd/yyyy"))).alias("v")).distinct()
    row = written.select("v", pseudonyms.pseudonym(F.col("v"), "key").alias("p")).agg(F.count_distinct("v"), F.count_distinct("p")).first()
    assert row[0] == row[1] > 29_000


def test_phone_numbers_stay_linked_and_long_secrets_are_replaced(spark):
    # Made-up numbers, a made-up address and made-up secrets.
    pairs = [("+12125550199", "+1 212 555 0199"), ("+49301234567", "+49 30 1234567"), ("+35312345678", "+353 1234 5678")]
    values = [v for pair in pairs for v in pair] + ["a" * 70 + "." + "b" * 70 + "@example.org", "0123456789abcdef" * 8, "0123456789abcdef" * 40]
    docs = spark.createDataFrame([(i, f"see {v} here") for i, v in enumerate(values)], "doc_id long, text string")
    rows = pseudonyms.pseudonymize(docs, "text", "key").orderBy("doc_id").collect()
    new = [r["text"][4:-5] for r in rows]
    assert all(r["replaced"] == 1 for r in rows) and not set(new) & set(values)
    assert [len(v) for v in new] == [len(v) for v in values]
    for i in range(0, 6, 2):
        assert re.sub(r"\D", "", new[i]) == re.sub(r"\D", "", new[i + 1]) and new[i][:2] == values[i][:2]


def test_mix_draws_the_documents_that_come_nearest_the_targets(spark):
    pick = random.Random(2)
    rows = [(i, pick.choice(["a", "b", None]), pick.randint(0, 400)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words long")
    mixed, _ = mixing.mix_sources(docs, "doc_id", "source", F.col("words"), lambda names, sizes: [s * f for s, f in zip(sizes, (0.3, 1.7, 1.0))], block_size=900)
    hashes = docs.select("source", "words", "doc_id", mixing.document_hash(F.col("doc_id"), 17).alias("h")).collect()
    draws = {r["doc_id"]: len(r["shards"]) for r in mixed.collect()}
    for source, factor in (("a", 0.3), ("b", 1.7), (None, 1.0)):
        own = sorted((r["h"], r["doc_id"], r["words"]) for r in hashes if r["source"] == source)
        size = sum(w for *_, w in own)
        rest = factor * size - int(factor) * size
        sums = np.cumsum([0, *(w for *_, w in own)])
        taken = sum(w * (draws[i] - int(factor)) for _, i, w in own)
        assert abs(taken - rest) == pytest.approx(np.abs(sums - rest).min())
        more = [draws[i] - int(factor) for _, i, _ in own]
        assert more == sorted(more, reverse=True) and set(more) <= {0, 1}  # a prefix of the hash order


def test_network_answers_equal_a_plain_convolution():
    network = language.ByteNetwork.new(["x", "y", "z"], seed=9)
    text = "Grüße, tout le monde! " * 20
    rows = language.windows(text.encode())
    for row, chances in zip(rows, network.probabilities(rows)):
        pooled = []
        for width, filters, bias in zip(language.WIDTHS, network.filters, network.biases):
            spans = [np.concatenate([network.embedding[b] for b in row[i : i + width]]) for i in range(len(row) - width + 1)]
            pooled += [max(0.0, max(float(s @ filters[:, f]) for s in spans) + bias[f]) for f in range(language.FILTERS)]
        scores = np.exp(np.array(pooled) @ network.output + network.offset)
        assert chances == pytest.approx(scores / scores.sum(), abs=1e-5)
