"""Every text operator against a plain version of itself, on rows that the tests build.

All texts are made up for these tests, personal data and credentials included.
"""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rankforge.llm import bpe, decontamination, language_model, near_dedup, personal_data, secrets, substring_dedup, suffix_order, syncmers, toxicity, window_dedup
from rankforge.llm.components import connected_components
from rankforge.sources.paths import work_dir

SCHEMA = "doc_id long, text string, kept boolean, spans string, part int, key long"


def some_texts():
    rng = random.Random(7)
    words = ["alpha", "Beta", "gamma", "delta", "é", "ñandú", "🙂", "x1", "the", "of"]
    passage = " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(70))
    texts = [None, "", " \t\n", "one", "one", passage, passage, f"before {passage} after", passage.replace("alpha", "omega", 1), "ab" * 3000, "aba" * 2000]
    return texts + [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 200))) for _ in range(25)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, blanks, copies, a long text without spaces, a row without id, clashing columns."""
    rows = [(i * 3, t, False, "x", 1, 2) for i, t in enumerate(some_texts())] + [(None, some_texts()[5], True, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts(docs):
    return {(1 << 62 if r.doc_id is None else r.doc_id): r.text or "" for r in docs.collect()}


def by_id(frame):
    return {(1 << 62 if r.doc_id is None else r.doc_id): r for r in frame.collect()}


def removed_places(items, size):
    """Places of each sequence covered by a window that a smaller id has."""
    owner = {}
    for i in sorted(items):
        for j in range(len(items[i]) - size + 1):
            owner.setdefault(items[i][j : j + size], i)
    return {
        i: {k for j in range(len(own) - size + 1) if owner[own[j : j + size]] < i for k in range(j, j + size)}
        for i, own in items.items()
    }


def test_repeated_word_windows_are_cut(docs, texts):
    words = {i: tuple(re.findall(r"[^\x20\x09-\x0D]+", t)) for i, t in texts.items()}
    gone = removed_places(words, 20)
    for i, row in by_id(window_dedup.remove_repeated_windows(docs, 20)).items():
        assert (row.n_words, row.n_removed) == (len(words[i]), len(gone[i]))
        assert row.kept_text == " ".join(w for k, w in enumerate(words[i]) if k not in gone[i])
        assert {k for s in row.spans for k in range(s.first, s.last)} == gone[i]


def test_repeated_substrings_are_cut(docs, texts):
    data = {i: t.encode() for i, t in texts.items()}
    gone = removed_places(data, 50)
    for i, row in by_id(substring_dedup.remove_repeated_substrings(docs)).items():
        assert (row.n_bytes, row.n_removed) == (len(data[i]), len(gone[i]))
        assert bytes(row.kept) == bytes(b for k, b in enumerate(data[i]) if k not in gone[i])


def test_a_passage_with_many_surroundings_is_cut(docs, texts):
    data = {i: t.encode() for i, t in texts.items()}
    gone = removed_places(data, 50)
    for i, row in by_id(substring_dedup.remove_repeated_substrings(docs, common_runs=1)).items():
        assert {k for s in row.spans for k in range(s.first, s.last)} == gone[i]
        assert bytes(row.kept) == bytes(b for k, b in enumerate(data[i]) if k not in gone[i])


def test_suffix_blocks_are_in_order():
    rng = np.random.default_rng(1)
    text = np.concatenate([rng.integers(97, 99, 3000), np.full(500, 97), np.tile([97, 98, 99], 200)]).astype(np.uint8)
    order = np.concatenate(list(suffix_order.sorted_suffixes(text, np.arange(len(text)), 50, block=300)))
    raw = text.tobytes()
    heads = [raw[i : i + 50].ljust(50, b"\0") for i in order]
    assert sorted(order) == list(range(len(text))) and heads == sorted(heads)


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(3)
    base = [[str(rng.randrange(500)) for _ in range(120)] for _ in range(6)]
    rows = ["", None, "a b", "A  b", *(" ".join(w) for w in base)]
    for words in base:
        for changes in (1, 2, 3, 4, 8):
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(120)] = "new"
            rows.append(" ".join(copy))
    shingles = []
    for text in rows:
        w = (text or "").lower().split()
        shingles.append({tuple(w[j : j + 5]) for j in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()})
    group = list(range(len(rows)))
    for i, a in enumerate(shingles):
        for j, b in enumerate(shingles[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    for node_documents in (3, 1000):
        found = {r.doc_id: r for r in near_dedup.near_duplicates(frame, node_documents=node_documents).collect()}
        assert [found[i].component_id for i in range(len(rows))] == group
        assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(shingles[r.doc_id]) for r in found.values())


def test_a_group_many_times_larger_than_a_node_stays_whole(spark):
    words = [f"w{i}" for i in range(80)]
    # Copies are similar to the first text, but most are not similar enough to each other.
    rows = [(0, " ".join(words)), *((i, " ".join([*words[: i % 70 + 5], f"new{i}", *words[i % 70 + 6 :]])) for i in range(1, 500))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_dedup.near_duplicates(docs, node_documents=100).groupBy("component_id").count().collect()
    assert [(r.component_id, r["count"]) for r in found] == [(0, 500)]


def test_pipeline_drops_documents_that_share_four_fifths(spark):
    words = [f"w{i}" for i in range(104)]
    changed = ["new" if i in (20, 60) else w for i, w in enumerate(words)]  # 90 of 110 runs are common
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed)), (3, "another text")], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {1, 3}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 50), (50, 100)], "a long, b long")
    assert {r.node: r.component for r in connected_components(edges).collect()} == {**dict.fromkeys(range(1, 41), 1), 50: 50, 100: 50}


def test_language_model_sums_to_one_and_prefers_seen_order(spark):
    rows = [(i, "the cat sat on the mat") for i in range(6)] + [(6, "mat the on sat cat the"), (7, None), (8, "unseen words")]
    scored = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 6, work_dir(spark, "model"))
    found = by_id(scored)
    assert found[0].train_tokens == 42 and found[7].n_tokens == 1 and (found[8].n_tokens, found[8].n_known) == (3, 1)
    assert found[0].score > found[6].score and math.isclose(found[0].base_score, found[6].base_score)
    assert math.isclose(found[7].base_score, math.log10(7 / (42 + 6 + 1)))


def plain_kneser_ney(texts, order):
    """A function that gives the probability of a word after the words before it, from plain dictionaries."""
    vocabulary = {w for t in texts for w in [*t.split(), "</s>"]}
    counts = {order: Counter()}
    for text in texts:
        words = ["</s>"] * (order - 1) + text.split() + ["</s>"]
        counts[order].update(tuple(words[i : i + order]) for i in range(len(words) - order + 1))
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(run[1:] for run in counts[n + 1])
    off = {n: language_model.discounts([sum(v == k for v in c.values()) for k in (1, 2, 3, 4)]) for n, c in counts.items()}

    def probability(run):
        n = len(run)
        if not n:
            return 1 / (len(vocabulary) + 1)
        lower = probability(run[1:])
        own = [v for r, v in counts[n].items() if r[:-1] == run[:-1]]
        if not own:
            return lower
        seen = counts[n][run]
        return (max(seen - off[n][min(seen, 3)], 0) + sum(off[n][min(v, 3)] for v in own) * lower) / sum(own)

    return vocabulary, probability


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model_equals_plain_version(spark, order):
    rng = random.Random(order)
    texts = [" ".join(rng.choice("a b c d e f g h".split()[: 2 + i % 7]) for _ in range(rng.randrange(12))) for i in range(60)]
    rows = [(i, t) for i, t in enumerate([*texts, "a b zzz c", "h g h g"])]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(language_model.score_documents(frame, F.col("doc_id") >= 60, work_dir(spark, "model"), order))
    vocabulary, probability = plain_kneser_ney(texts, order)
    for before in (("a", "b", "c"), ("</s>",) * 3, ("h", "zzz", "a")):
        assert math.isclose(sum(probability((*before[4 - order :], w)) for w in [*vocabulary, "zzz"]), 1)
    for i, text in rows:
        words = ["</s>"] * (order - 1) + text.split() + ["</s>"]
        want = sum(math.log10(probability(tuple(words[j : j + order]))) for j in range(len(words) - order + 1))
        assert math.isclose(found[i].score, want, rel_tol=1e-9), text


def test_frequent_words_have_small_ids(spark):
    text = " ".join(f"w{i}" for i in range(60) for _ in range(1 + i % 7))
    batch = pa.RecordBatch.from_pydict({"doc_id": [0, 1], "train": [True, True], "text": [text, text[: text.index(" w30")]]})
    tokens = next(language_model._token_chunks(iter([batch])))[2]
    vocabulary = language_model.count_words(spark.createDataFrame(batch.to_pylist(), "doc_id long, train boolean, text string"), work_dir(spark, "words"), 3)
    ids, counts = vocabulary.look_up(np.append(tokens, np.uint64(7)))
    expected = Counter(tokens.tolist())
    assert counts.tolist() == [*(expected[t] for t in tokens.tolist()), 0] and ids[-1] == -1
    found = dict(zip(ids[:-1].tolist(), counts[:-1].tolist(), strict=True))
    assert len(found) == len(expected) == vocabulary.words
    for bucket in range(3):
        own = [found[i] for i in sorted(found) if i % 3 == bucket]
        assert own == sorted(own, reverse=True)


def test_counts_travel_compressed():
    rng = np.random.default_rng(1)
    ids, stats = np.arange(5000, dtype=np.uint32), rng.integers(0, 3, (5000, 5)).astype(np.uint32)
    packed = pa.table(language_model._pack(ids % 2, docs=ids, counts=stats.view([("", np.uint32)] * 5).ravel()))
    assert packed["counts"].nbytes < stats.nbytes / 8
    back = language_model._unpack(packed["counts"], width=5).reshape(-1, 5)
    assert (language_model._unpack(packed["docs"]) == [*range(0, 5000, 2), *range(1, 5000, 2)]).all()
    assert (back == np.concatenate([stats[::2], stats[1::2]])).all()


def test_order_of_keys_that_share_leading_bits():
    keys = np.random.default_rng(2).integers(0, 50, 3000).astype(np.uint64) << np.uint64(58) | np.arange(3000, dtype=np.uint64) % np.uint64(11)
    assert (language_model._order(keys) == np.argsort(keys, kind="stable")).all()
    assert not len(language_model._order(keys[:0]))


def test_personal_data_matches_plain_patterns(docs, spark):
    rng = random.Random(5)
    pieces = ["a", "@", "b.c", "12", ".", "+", " ", "-", "(", "é", "4539578763621486", "x@y", "255", "256", "🙂"]
    rows = ["".join(rng.choice(pieces) for _ in range(40)) for _ in range(300)]
    for text in rows:
        expected = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        expected += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
        assert [s for s in personal_data.base_spans(text) if s[0] < 2] == sorted(expected, key=lambda s: (s[1], s[0]))
    assert personal_data.passes_luhn("4539578763621486") and not personal_data.passes_luhn("4539578763621487")
    assert len(by_id(personal_data.find_personal_data(docs))) == docs.count()


def test_terms_that_disclose_an_entity_go(spark):
    rows = [(i, f"note {i} zorbagle wrote from u7@mail.com today{i}", "x") for i in range(5)] + [(9, "zorbagle was here", None), (10, None, "y")]
    clean = by_id(personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string, spans string")))
    assert "zorbagle" not in clean[9].text and "@" not in clean[0].text and "[email]" in clean[0].text
    assert clean[10].text is None and clean[10].spans == "y"


def test_terms_near_an_entity_that_stands_once_or_in_copies_go(spark):
    # The people and addresses are made up for this test.
    once, copied = "Yesterday Quillfeather wrote from q1@mail.com again", "Yesterday Zorbagle wrote from z2@mail.com again"
    others = ["Quillfeather was here", "Zorbagle was here", *["yesterday someone wrote from here again " * 50] * 100]
    rows = list(enumerate([once, *[copied] * 30, *others]))
    clean = by_id(personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")))
    assert "Quillfeather" not in clean[31].text and "Zorbagle" not in clean[32].text
    assert clean[0].text.startswith("Yesterday ") and clean[33].text == rows[33][1]


def test_secrets_match_plain_patterns(docs, spark):
    rows = ["token: token:abcdefgh", "PassWord='hunter22x' api_key=\"abc\" secret=é", f"AKIA{'A' * 15} AKIA{'B' * 16}", "🙂 0123456789abcdef0123456789", None, ""]
    found = by_id(secrets.find_secrets(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")))
    assert [[(s.kind, s.first, s.last) for s in found[i].secrets] for i in range(6)] == [
        [], [("assign", 0, 19)], [("access", 20, 40)], [("hex", 2, 28)], [], []
    ]
    assert len(by_id(secrets.find_secrets(docs))) == docs.count()
    assert secrets.trigram_query("AKIA[A-Z0-9]+") == [["aki", "kia"]] and secrets.trigram_query("[0-9a-f]+") == []


def test_edited_copies_of_test_items_are_found(spark):
    rng = random.Random(2)
    item = [f"w{rng.randrange(10_000)}" for _ in range(40)]
    edited = [*item[:10], "added", *item[10:20], *item[22:30], "changed", *item[31:]]
    other = " ".join(f"w{rng.randrange(10_000)}" for _ in range(300))
    rows = [(1, f"{other} {' '.join(item).upper()}. {other}"), (2, f"{other} {' '.join(edited)} {other}"), (3, other), (4, None), (5, "")]
    docs, items = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "a b")], "item_id long, text string")
    found = by_id(decontamination.contaminated_passages(docs, items))
    assert set(found) == {1, 2} and found[1].score == 1 and (found[1].first, found[1].last) == (300, 340)


def test_copies_with_every_fifth_word_changed_are_found(spark):
    item = [f"w{i}" for i in range(38)]
    edited = " ".join(f"new{i}" if i % 5 == 4 else w for i, w in enumerate(item))
    docs = [(1, f"before it {edited} and after"), (2, "nothing of the kind"), *((i, " ".join(item[:9])) for i in range(3, 9))]
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = by_id(decontamination.contaminated_passages(spark.createDataFrame(docs, "doc_id long, text string"), items))
    assert set(found) == {1} and math.isclose(found[1].score, (31 - 7) / 38)


def test_lexicon_catches_misspellings_and_quotes():
    lexicon = toxicity.compile_lexicon(["idiot", "scum", "lowei*"])
    texts = ["idiot", "idi0t", "idot", "scom", "loweiabc", 'he said "idiot" then', "", "fine words"]
    assert toxicity.count_hits(texts, lexicon).tolist() == [[1, 0, 0, 0], [0, 1, 0, 0], [0, 1, 0, 0], [0] * 4, [0, 0, 1, 0], [0, 0, 0, 1], [0] * 4, [0] * 4]


def test_abuse_between_quotations_is_not_quoted():
    lexicon = toxicity.compile_lexicon(["idiot", "scum", "scumbag"])
    texts = ['"fine" you idiot "ok"', "he wrote « idiot » there", "„idiot“ again", "scun", "scumbay"]
    assert toxicity.count_hits(texts, lexicon).tolist() == [[1, 0, 0, 0], [0, 0, 0, 1], [0, 0, 0, 1], [0] * 4, [0, 1, 0, 0]]


def test_toxicity_on_held_out_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    scored = toxicity.toxicity_job(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    right = Counter(r.predicted == r.toxic for r in scored)
    assert right[True] / len(scored) > 0.93


def test_fingerprints_of_odd_texts(docs, texts):
    found = by_id(syncmers.edit_robustness(docs))
    assert len(found) == len(texts)
    assert all(found[i].n_chars == len(t) for i, t in texts.items())
    assert found[15].own == found[18].own and found[0].own == [] and all(0 <= r.near_edited <= 1 for r in found.values())
    assert found[15].edited == texts[15][: len(texts[15]) - len(texts[15]) // 4] + texts[18][: len(texts[15]) // 4]


def test_long_documents_show_a_short_common_passage(spark):
    passage = " ".join(f"shared{i}" for i in range(30))
    rows = [(d, " ".join([*(f"{d}a{i}" for i in range(3000 * d)), passage, *(f"{d}b{i}" for i in range(3000))])) for d in (1, 2)]
    found = by_id(syncmers.edit_robustness(spark.createDataFrame(rows, "doc_id long, text string")))
    places = [{a.hash: a.position for a in found[d].own} for d in (1, 2)]
    common = places[0].keys() & places[1].keys()
    assert len(common) >= 5 and {places[1][h] - places[0][h] for h in common} == {3000}
    assert math.isclose(found[1].near_next, len(common) / len(places[0].keys() | places[1].keys()))


def test_bpe_equals_the_public_library(docs, texts):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/{bpe.TOKENIZER_FILE}"
    library, own = Tokenizer.from_file(path), bpe.read_vocabulary(path)
    odd = ["it's WE'LL", "ΑΣ ΣΑΣ", "İ ß ẞ", "a\x1cb\x85c", "<|endoftext|>hi<|startoftext|>", "ẛ̣ ﬁ Å ½ ²", "日本🙂", "a" * 300]
    for text in odd:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode([text])[0] == np.array(ids, "<u4").tobytes()
    for i, row in by_id(bpe.decode_documents(bpe.encode_documents(docs, own), own)).items():
        ids = library.encode(texts[i], add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.decoded == library.decode(ids, skip_special_tokens=False)


def test_very_long_words_are_encoded():
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/{bpe.TOKENIZER_FILE}"
    rng = random.Random(1)
    words = ["".join(rng.choice("etaoinshr") for _ in range(n)) for n in (1, 2, 3, 4, 5, 1000, 100_000)]
    ids = Tokenizer.from_file(path).encode(" ".join(words), add_special_tokens=False).ids
    assert np.frombuffer(bpe.read_vocabulary(path).encode([" ".join(words)])[0], "<u4").tolist() == ids


def test_pipeline_judges_rows_not_ids(spark, tmp_path):
    """Rows that share an id or have none; the insults are made up and teach the model."""
    rng, insults = random.Random(5), "vile gronk snarfer blorch mudwit krelp dunfer zotter plimbo quarg hexter wobnik".split()

    def text(*extra):
        words = [f"word{rng.randrange(500)}" for _ in range(60)]
        return " ".join([*words[:30], *extra, *words[30:]])

    rows = [(i, text(*rng.sample(insults, 4)) if i % 2 else text()) for i in range(80)]
    item, clean, copied = text(), text(), text()
    odd = [(None, text(*insults[:5])), (None, clean), (None, None), (900, copied), (900, copied), (901, copied), (902, f"{text()} {item}"), (902, "")]
    spark.createDataFrame([*rows, *odd], "doc_id long, text string").selectExpr("*", "'x' as _key").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = Counter(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert found.pop(None) == 2 and found.pop(900, 0) + found.pop(901, 0) == 1
    assert found == {**{i: 1 for i in range(0, 80, 2)}, 902: 1}


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    vocabulary = bpe.read_vocabulary(f"{os.environ['TOKENIZER_DIR']}/{bpe.TOKENIZER_FILE}")
    model = toxicity.train_toxicity(empty, spark.createDataFrame([], "doc_id long, toxic int"))
    for result in (
        window_dedup.remove_repeated_windows(empty), substring_dedup.remove_repeated_substrings(empty), near_dedup.near_duplicates(empty),
        personal_data.find_personal_data(empty), secrets.find_secrets(empty), syncmers.edit_robustness(empty), bpe.encode_documents(empty, vocabulary),
        toxicity.score_toxicity(empty, model), decontamination.contaminated_passages(empty, spark.createDataFrame([], "item_id long, text string")),
        language_model.score_documents(empty, F.lit(False), work_dir(spark, "empty-model")),
    ):
        assert result.count() == 0


def test_long_runs_of_digits_are_no_address(spark):
    texts = ["0" * 5000 + ".1.1.1", "9" * 5000 + ".1.1.1", "0.00.000.0000", "256.1.1.1"]
    assert [personal_data.base_spans(t) for t in texts] == [[(1, 0, 5006)], [], [(1, 0, 13)], []]


def test_unrelated_text_discloses_nothing_more(spark):
    # The people and addresses are made up for this test.
    rows = ["Yesterday Quillfeather wrote from q1@mail.com", "a rare word, wildly, beside z2@mail.com", *["wildly rare birds sing"] * 4]
    padded = [*rows, *["other words stand here, none of them near an address " * 40] * 200]
    found = [
        {r.term: r.share for r in personal_data.disclosing_terms(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
        for texts in (rows, padded)
    ]
    assert found[0] == found[1] and "quillfeather" in found[0] and "wildly" not in found[0]


def test_next_document_however_far_apart_ids_are(spark):
    ids = [1, 10**18, -5, 7, 8, 9, 10**18 + 1]
    found = syncmers.following_ids(spark.createDataFrame([(i,) for i in ids], "doc_id long"), per_part=2).collect()
    assert {r.doc_id: r.next_id for r in found} == dict(zip(sorted(ids), sorted(ids)[1:] + [-5]))


def test_pairs_among_many_pages_of_one_template_are_found(spark):
    """800 pages share a template, three quarters of each page; each has one near copy of its own."""
    rng, template, rows = random.Random(2), " ".join(f"t{i}" for i in range(230)), []
    for page in range(400):
        own = [f"p{page}w{i}" for i in range(40)]
        edited = [*own[:-1], "edit"]
        rows += [(2 * page, f"{template} {' '.join(own)}"), (2 * page + 1, f"{template} {' '.join(edited)} {rng.random()}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(near_dedup.near_duplicates(docs, similarity=95, node_documents=80))
    assert all(r.component_id in (i, i - i % 2) for i, r in found.items())
    assert sum(found[i].component_id == i - 1 for i in range(1, 800, 2)) >= 0.95 * 400


def test_common_shingles_of_a_node_are_counted_exactly():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(0, 400, rng.integers(1, 150)).astype(np.uint32) ** 2 // 90) for _ in range(200)]
    common = near_dedup.CommonShingles(sets)
    for i in (0, 5, 127, 128, 199):
        assert common.of(i).tolist() == [len(np.intersect1d(sets[i], s)) for s in sets]


def plain_alignment(passage, item):
    """Best score of any local alignment, cell by cell."""
    best, above = 0, [0] * (len(passage) + 1)
    for word in item:
        row = [0]
        for i, other in enumerate(passage):
            row.append(max(0, above[i] + (1 if word == other else -1), above[i + 1] - 1, row[i] - 1))
        best, above = max(best, *row), row
    return best / len(item)


def test_contaminated_documents_equal_aligning_every_pair(spark):
    """Common phrases lead to no item by themselves; edited copies are found, one item copied often."""
    rng = random.Random(8)
    items = [[rng.choice("abcdefgh") + str(rng.randrange(30)) for _ in range(30)] for _ in range(6)]
    items = [[*item[:10], "as", "a", "matter", "of", "fact", *item[10:]] for item in items]
    docs = [["as", "a", "matter", "of", "fact", str(i)] for i in range(150)] + [items[0]] * 40
    for item in items:
        for changes in (0, 3, 6, 9, 14):
            copy = [w if i not in rng.sample(range(35), changes) else "new" for i, w in enumerate(item)]
            docs.append([*("x" * rng.randrange(1, 9) for _ in range(12)), *copy, "end"])
    frame = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    found = decontamination.contaminated_passages(frame, spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string"))
    scores = {(d, i): plain_alignment(doc, item) for d, doc in enumerate(docs) for i, item in enumerate(items)}
    want = {pair: score for pair, score in scores.items() if score >= decontamination.LEAST_SCORE}
    assert {(r.doc_id, r.item_id): r.score for r in found.collect()} == pytest.approx(want)
    table = decontamination.SeedTable([1], ["one two three four five six"])
    table.keep_rare(np.array([0, 3, 900]), 1000)
    assert len(table.seeds) == 1
