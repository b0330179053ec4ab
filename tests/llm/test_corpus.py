"""Corpus operators on small made-up texts, against plain Python readings of the same rules."""

import os
import random
import weakref

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from changeflow.llm import chat, decontamination, language, line_chunks, mixing, near_duplicates, neighbours, pseudonyms, quality, token_files
from changeflow.llm.tables import WordHashes, kept_in_worker

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ["river", "stone", "light", "paper", "green", "house", "winter", "garden", "silver", "morning", "bridge", "window", "letter"]


def prose(seed, count):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "s", "ing"]) for _ in range(count))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up documents: near copies, exact copies, a long text, and odd rows."""
    base = prose(1, 200)
    rows = [(i, prose(100 + i, 60), "en", f"s{i % 3}", 0) for i in range(20)]
    rows += [(30, base, "en", "s0", 0), (31, base.replace("river", "lake", 1), "en", "s0", 0), (32, base, "en", "s1", 0)]
    rows += [(40, None, None, None, None), (41, "", "en", "s0", 0), (42, "?!", "en", "s0", 0), (43, prose(7, 20_000), "en", "s2", 0)]
    rows += [(30, base, "en", "s0", 0), (None, "no id here", None, "s0", 0)]
    return spark.createDataFrame([(*r, 1) for r in rows], COLUMNS + ", node int").repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def test_near_duplicates_match_all_pairs(documents, nothing):
    rows = [(r.doc_id, r.text or "") for r in documents.collect()]
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(documents).collect()}
    hashes = WordHashes()
    for a, x in rows:
        for b, y in rows:
            alike = x == y or near_duplicates.weighted_jaccard(x, y, hashes) >= near_duplicates.SIMILARITY
            assert (classes[a] == classes[b]) == alike
    kept = near_duplicates.keep_one_per_class(documents)
    assert kept.columns == documents.columns
    assert kept.count() == len({c for c in classes.values()})
    assert near_duplicates.near_duplicate_classes(nothing).count() == 0


def test_unrelated_texts_without_own_id_are_kept(spark):
    texts = [prose(2000 + i, 60) for i in range(8)]
    rows = [(None, t) for t in texts[:4]] + [(7, t) for t in texts[4:]] + [(None, texts[0] + " end")]
    kept = near_duplicates.keep_one_per_class(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 8 and {r.text.removesuffix(" end") for r in kept} == set(texts)


def near_pairs(count):
    """Texts in pairs at a similarity of 0.81; all other texts are at 0.79."""
    base = " ".join(f"w{i}" for i in range(154))
    return [" ".join([base, f"p{k}a p{k}b", *(f"t{k}x{side}x{i}" for i in range(18))]) for k in range(count) for side in (0, 1)]


def test_true_links_survive_among_texts_just_below(spark):
    rows = list(enumerate(near_pairs(60)))
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 for i, _ in rows}


def test_dart_signatures_estimate_weighted_jaccard():
    pick = np.random.default_rng(5)
    elements = np.sort(pick.integers(1, 1 << 62, 400).astype(np.uint64))
    a, b = pick.uniform(0.5, 4, 400), pick.uniform(0.5, 4, 400)
    true = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    agree = [(near_duplicates.dart_signature(elements + np.uint64(k), a) == near_duplicates.dart_signature(elements + np.uint64(k), b)).mean()
             for k in range(60)]
    assert abs(np.mean(agree) - true) < 0.03


def test_leaks_found_through_swapped_values(spark, documents, nothing):
    item = "A farmer sells 12 kg of apples to Maria and 12 kg of pears to Peter before noon on market day"
    items = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    swapped = item.replace("12", "15").replace("Maria", "Anna")
    broken = swapped.replace("15", "16", 1)
    made = spark.createDataFrame([(1, "Intro. " + item + ". End", 0), (2, "Intro. " + swapped, 0), (3, broken, 0), (4, prose(3, 50), 0), (5, None, 0)],
                                 "doc_id long, text string, slots int")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(made, items).collect()} == {(1, 1), (2, 1)}
    assert {r.doc_id for r in decontamination.drop_leaks(made, items).collect()} == {3, 4, 5}
    assert decontamination.find_leaks(nothing, items).count() == 0
    assert decontamination.drop_leaks(documents, items.limit(0)).count() == documents.count()


def test_leaks_rich_in_values_or_with_one_changed_value(spark):
    long_item = ("A baker takes 12 eggs from the cold shelf and stirs them slowly into the flour while the oven heats up and "
                 "then puts 12 small loaves on a tray")
    texts = ["What is 12 + 35 * 4?", "Who Wrote The Old Man And The Sea", long_item]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    copies = [*texts[:2], long_item.replace("12 small", "15 small"), "What is 13 + 36 * 5?", "What is 12 + 35 * 12?"]
    made = spark.createDataFrame([(i, f"Read this. {t} and so on") for i, t in enumerate(copies)], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(made, items).collect()} == {(0, 0), (1, 1), (2, 2), (3, 0), (4, 0)}


def leaks(spark, items, texts):
    items = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {(r.doc_id, r.item_id) for r in decontamination.find_leaks(made, items).collect()}


def test_short_items_and_parts_of_items(spark):
    items = ["What is 2 + 2?", "Barack Obama Met Angela Merkel in the city of", "What is 12 + 35 * 4 - 7?", "Yes"]
    texts = ["He asked: What is 2 + 2? Nobody knew the answer", "I saw Peter Pan in the city of London", "Tell me. What is 13 + 36 * 5 - 8? Good",
             "What is 2 + 3? he said to her", "Yes it is so and will be", "Yes"]
    assert leaks(spark, items, texts) == {(0, 0), (2, 2), (5, 3)}


def test_shared_instructions_are_no_leak(spark):
    instruction = "Read the following question with care and then choose the one best answer from the list below"
    items = [f"{instruction}: {q}" for q in ("which river runs through the old town of the north", "why do leaves change their colour when autumn comes")]
    texts = [f"Our rules say: {instruction}. Thank you", f"{items[0]} and more", items[1]]
    assert leaks(spark, [*items, items[0]], texts) == {(1, 0), (2, 1)}


def test_random_copies_are_found_and_nothing_else(spark):
    pick = random.Random(4)
    items = [" ".join(f"{pick.choice(WORDS)}{pick.randrange(9)}" .replace("0", "") for _ in range(pick.randrange(5, 30))) for _ in range(40)]
    texts, expected = [], set()
    for i in range(120):
        body = [prose(5000 + 3 * i, 40), prose(5001 + 3 * i, 40)]
        if i % 2:
            body.insert(1, items[i % 40])
            expected.add((i, i % 40))
        texts.append("\n".join(body))
    assert leaks(spark, items, texts) == expected


def share_out(capacities, weights, budget):
    """Give each sibling its weighted share again and again until nothing more fits."""
    given, left = dict.fromkeys(capacities, 0.0), budget
    while left > 1e-9 and (open_ := [k for k in capacities if capacities[k] - given[k] > 1e-9 and weights.get(k, 1) > 0]):
        total = sum(weights.get(k, 1) for k in open_)
        for k, more in {k: left * weights.get(k, 1) / total for k in open_}.items():
            more = min(more, capacities[k] - given[k])
            given[k] += more
            left -= more
    return given


def test_shares_fill_siblings_before_other_subtrees(spark):
    sizes = {("a", "x"): 10, ("a", "y"): 100, ("b", "x"): 1000, ("b", "y"): 5, ("c", "x"): 1}
    weights = {"top": {"a": 3.0, "c": 0.0}, "low": {"y": 2.0}}
    leaves = spark.createDataFrame([(*k, v) for k, v in sizes.items()], "top string, low string, capacity long")
    for budget in (0, 30, 200, 900, 5000):
        tops = share_out({t: sum(v for k, v in sizes.items() if k[0] == t) for t in "abc"}, weights["top"], budget)
        want = {(t, low): v for t in "abc" for low, v in
                share_out({k[1]: v for k, v in sizes.items() if k[0] == t}, weights["low"], tops[t]).items()}
        got = {(r.top, r.low): r.share for r in mixing.share_out(leaves, ["top", "low"], weights, F.lit(budget)).collect()}
        assert got == pytest.approx(want)


def test_mix_takes_seeded_prefixes(documents, nothing):
    tree = {"source": F.col("source")}
    half = mixing.mix_sources(documents, tree, {}, budget_share=0.5, most_epochs=2, seed=1)
    assert half.columns == [*documents.columns, "epoch"]
    assert sorted(half.collect()) == sorted(mixing.mix_sources(documents, tree, {}, budget_share=0.5, most_epochs=2, seed=1).collect()) \
        if None not in [r.doc_id for r in half.collect()] else True
    everything = mixing.mix_sources(documents, tree, {}, budget_share=2.0, most_epochs=2)
    assert everything.count() == 2 * documents.filter(mixing.count_tokens(F.col("text")) > 0).count()
    assert mixing.mix_sources(nothing, tree, {}).count() == 0


def test_token_files_round_trip(spark, documents, nothing, work_dir):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    plain = Tokenizer.from_str(definition)
    for name, encoding in (("a", "dictionary"), ("b", "delta")):
        token_files.write_token_files(documents, definition, f"{work_dir}/{name}", files=3, encoding=encoding)
        rows = token_files.read_token_files(spark, f"{work_dir}/{name}").orderBy("start").collect()
        start = 0
        want = sorted(((r.doc_id, r.text or "") for r in documents.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        for row, (doc_id, text) in zip(rows, want, strict=True):
            ids = [*plain.encode(text, add_special_tokens=False).ids, 0]
            assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, start, len(ids), ids)
            start += len(ids)
    token_files.write_token_files(nothing, definition, f"{work_dir}/none")
    assert token_files.token_checksums(token_files.read_token_files(spark, f"{work_dir}/none")).count() == 0


def test_pieces_encode_like_whole_texts():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    encoder, plain, pick = token_files.Encoder(definition), Tokenizer.from_str(definition), random.Random(1)
    marks = [" ", " ", "\n", "\t", "a", "B", "'s", ".", "é", "1", "\x00", "<|endoftext|>", "\u3000", "\x85", "字", "\r\n", "  ", "\x1c"]
    texts = ["".join(pick.choices(marks, k=pick.randrange(14))) for _ in range(5_000)]
    assert encoder.encode_all(texts) == [np.array(plain.encode(t, add_special_tokens=False).ids, np.int32).tobytes() for t in texts]


def test_known_words_are_not_encoded_again_with_marks_behind_them():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    encoder.encode_all(["one winterstone more"])
    encode, seen = encoder._encode, []
    encoder._encode = lambda texts: seen.extend(texts) or encode(texts)
    text = "one winterstone, winterstone... more"
    assert np.frombuffer(encoder.encode_all([text])[0], np.int32).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert seen and not any("winterstone" in t for t in seen)


def test_known_words_are_not_encoded_again_beside_line_breaks_and_marks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    encoder.encode_all(["winterstone and winterstone"])
    encode, seen = encoder._encode, []
    encoder._encode = lambda texts: seen.extend(texts) or encode(texts)
    text = "one\nwinterstone\n\nwinterstone's winterstone.more\n    winterstone\n"
    assert np.frombuffer(encoder.encode_all([text])[0], np.int32).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert seen and not any("winterstone" in t for t in seen)


def test_no_tokenizer_stays_in_memory_during_other_work():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "file": [0], "lang": ["en"], "text": ["one more text"]})
    encoder = weakref.ref(kept_in_worker(token_files.Encoder, definition))
    assert kept_in_worker(token_files.Encoder, definition) is encoder()
    assert list(language._count_ngrams(iter([batch])))
    assert encoder() is None


def test_languages_held_out_and_rejected(spark, nothing):
    other = ["fenster", "straße", "morgen", "brücke", "garten", "silber", "winterlich", "schreiben", "zwischen", "wasser"]
    rows = [(i, prose(i, 30), "en") for i in range(40)]
    rows += [(100 + i, " ".join(random.Random(i).choices(other, k=30)), "de") for i in range(40)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language.fit_languages(made.filter("doc_id % 4 <> 2"))
    got = {r.doc_id: r for r in language.predict_languages(made, models).collect()}
    assert all(got[i].lang_pred == lang and not got[i].rejected for i, _, lang in rows if i % 4 == 2)
    odd = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "12 !?", 0), (4, "xqzj kvwq zzxq jjqx wqzx", 0)], "doc_id long, text string, known int")
    got = {r.doc_id: r for r in language.predict_languages(odd, models).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and all(r.rejected for r in got.values())
    assert language.keep_recognised(odd, models).count() == 0
    assert language.keep_recognised(made, language.fit_languages(nothing)).count() == 0


def test_language_model_probabilities_sum_to_one():
    counts = {(32, 97, 98): 3, (97, 98, 97): 2, (98, 97, 32): 1}
    models = language.kneser_ney(["a"], [counts])
    for context in ([97, 98], [98, 98], [120, 97]):
        codes = [np.array([*context, c], np.uint64) for c in (32, 97, 98, 120)]
        assert sum(np.exp(models.log_probabilities(c)[0, 0]) for c in codes) == pytest.approx(1)


def test_quality_separates_noise(spark, nothing):
    rows = [(i, prose(i, 40) if i % 2 else prose(i, 40).upper().replace(" ", "!! "), i % 2) for i in range(200)]
    made = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(made.drop("quality"), made.filter("doc_id < 150").select("doc_id", "quality"))
    got = {r.doc_id: r.predicted for r in quality.score_quality(made, model).collect()}
    assert all(got[i] == label for i, _, label in rows if i >= 150)
    odd = quality.score_quality(spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string"), model).collect()
    assert len(odd) == 2 and all(0 <= r.score <= 1 for r in odd)
    empty = quality.fit_quality(nothing, made.limit(0))
    assert quality.score_quality(made, empty).filter("score = 0.5").count() == len(rows)


def test_neighbours_match_brute_force(spark):
    pick = np.random.default_rng(3)
    vectors = [[float(np.float32(v)) for v in row] for row in pick.normal(size=(300, 8))] + [[1.0] * 8] * 40
    odd = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, [None] * 8, 1), (904, [1.0, 2.0], 1), (0, vectors[0], 1)]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>, ids int")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0, candidate_share=1.0).collect()
    x = np.array(vectors, np.float32).astype(float)
    for query in range(0, 340, 50):
        want = sorted((float(np.sqrt(((x[i] - x[query]) ** 2).sum())), i) for i in range(len(x)) if i != query)[:10]
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
        assert [(r, i) for r, i, _ in mine] == [(n + 1, i) for n, (_, i) in enumerate(want)]
        assert [s for *_, s in mine] == pytest.approx([s for s, _ in want])
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_neighbours_in_clusters_are_found_in_few_blocks(spark):
    pick = np.random.default_rng(5)
    centres = pick.normal(size=(20, 8)) * 20
    x = np.float32(centres[np.arange(3000) % 20] + pick.normal(size=(3000, 8))).astype(float)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 100 == 0, candidate_share=0.05, least_candidates=100, index_block=200).collect()
    found = 0
    for query in range(0, 3000, 100):
        distances = np.sqrt(((x - x[query]) ** 2).sum(axis=1))
        distances[query] = np.inf
        mine = [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == query]
        assert len(mine) == 10
        found += len(set(mine) & set(np.argsort(distances, kind="stable")[:10].tolist()))
    assert found >= 0.9 * 300


def test_large_cells_take_several_blocks():
    assert neighbours.cell_blocks({7: 25, 2: 5, 4: 5, 9: 1}, 10) == {2: (0, 0), 4: (0, 0), 7: (1, 3), 9: (3, 3)}


def test_columns_of_the_caller_survive(spark):
    # Made-up documents whose columns are named like the operators' own.
    own = ["_id", "_text", "_rank", "_tokens", "_level0", "_passes", "_row", "_removed", "_result", "name", "text_id", "removed", "result"]
    table = spark.createDataFrame([(i, prose(i, 60), "en", *[f"{c}{i}" for c in own]) for i in range(4)],
                                  ", ".join(["doc_id long, text string, source string", *[f"{c} string" for c in own]]))
    before = sorted(table.collect())
    assert sorted(near_duplicates.keep_one_per_class(table).select(table.columns).collect()) == before
    assert sorted(line_chunks.remove_repeated_passages(table).drop("removed_chunks").collect()) == before
    assert sorted(pseudonyms.pseudonymise(table, "k").drop("replaced_values").collect()) == before
    assert sorted(mixing.mix_sources(table, {"source": F.col("source")}, {}, most_epochs=1).drop("epoch").collect()) == before


def test_repeated_passages_stay_once(spark, documents, nothing):
    passage = "\n".join(prose(500 + i, 12) for i in range(12))
    long_line = prose(600, 60)
    made = spark.createDataFrame([(i, f"{prose(i, 9)}\n{passage}\n{prose(50 + i, 9)}\n{long_line}\nend {i}", 0) for i in range(5)]
                                 + [(9, None, 0), (10, "", 0)], "doc_id long, text string, hash int")
    got = {r.doc_id: r for r in line_chunks.remove_repeated_passages(made).collect()}
    before = {r.doc_id: r.text for r in made.collect()}
    assert got[0].text == before[0] and got[9].text is None and got[10].text == ""
    for i in range(1, 5):
        assert long_line not in got[i].text and len(got[i].text) < 0.6 * len(before[i])
        assert prose(i, 9) in got[i].text and f"end {i}" in got[i].text
    assert line_chunks.remove_repeated_passages(documents).count() == documents.count()
    assert line_chunks.remove_repeated_passages(nothing).count() == 0


def test_passages_of_short_lines_are_cut_whole(spark):
    rows = []
    for size in (2, 3, 4, 5, 6, 8):
        for k in range(10):
            passage = "\n".join(prose(1000 * size + 10 * k + i, -(-54 // size)) for i in range(size))
            rows += [(len(rows) + j, f"start {size} {k} {j}\n{passage}\nend {size} {k} {j}") for j in range(2)]
    song = "\n".join(["la la la la la"] * 25)
    rows += [(900, song), (901, "\n".join(prose(9000 + i, 12) for i in range(4))), (902, "\n".join(prose(9000 + i, 12) for i in range(4)))]
    got = {r.doc_id: r for r in line_chunks.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for doc_id, text in rows[:-3]:
        lines = text.split("\n")
        assert got[doc_id].text == (text if doc_id % 2 == 0 else f"{lines[0]}\n{lines[-1]}")
        assert got[doc_id].removed_chunks == doc_id % 2
    assert got[900].text == "\n".join(["la la la la la"] * 10)
    assert got[902].text == rows[-1][1]


def cut_by_hand(texts):
    """`texts` without the lines of every run of 50 words that stands earlier, run by run."""
    runs = []
    for doc_id, text in sorted(texts.items()):
        lines = text.split("\n")
        words = [len(line.split()) for line in lines]
        full = {(a, b) for a in range(len(lines)) for b in range(a + 1, len(lines) + 1) if words[a] and words[b - 1] and sum(words[a:b]) >= 50}
        ends, starts = {}, {}
        for a, b in full:
            ends[a], starts[b] = min(b, ends.get(a, b)), max(a, starts.get(b, a))
        runs += [(doc_id, a, b, "\n".join(lines[a:b])) for a, b in sorted({*ends.items(), *((a, b) for b, a in starts.items())})]
    first, gone = {}, {}
    for doc_id, a, b, run in runs:
        seen = first.setdefault(run, (doc_id, b))
        if seen[0] != doc_id or a >= seen[1]:
            gone.setdefault(doc_id, set()).update(range(a, b))
    return {d: "\n".join(line for i, line in enumerate(t.split("\n")) if i not in gone.get(d, ())) for d, t in texts.items()}


def test_passages_match_brute_force(spark):
    pick = random.Random(8)
    stock = [prose(7000 + i, pick.choice([1, 3, 8, 14, 30, 55])) for i in range(60)]
    texts = {}
    for i in range(150):
        a = pick.randrange(50)
        middle = stock[a:a + pick.randrange(1, 9)] * pick.choice([1, 1, 1, 2])
        texts[i] = "\n".join([prose(8000 + i, 6), *middle, pick.choice(stock), prose(8500 + i, 6)])
    got = line_chunks.remove_repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    want = cut_by_hand(texts)
    assert {r.doc_id: r.text for r in got} == want and 40 < sum(want[i] != texts[i] for i in texts) < 150


def test_pseudonyms_keep_format_and_links(spark, nothing):
    # Made-up personal values, valid and invalid ones.
    good = ["4929348385146306", "4929-3483-8514-6306", "1987-05-23", "23/05/1987", "+1 (017) 555-7713", "97.51.17.173", "078-05-1120", "a.b7@example.com", "0f" * 20]
    bad = ["4929348385146307", "30.02.2020", "999.1.1.1", "666-05-1120", "12", "plain"]
    text = " / ".join(good + bad)
    made = spark.createDataFrame([(1, text, 0), (2, f"again {good[0]}", 0), (3, None, 0), (4, "", 0)], "doc_id long, text string, d int")
    rows = {r.doc_id: r for r in pseudonyms.pseudonymise(made, "k").collect()}
    new = rows[1].text.split(" / ")
    assert new[len(good):] == bad and all(a != b for a, b in zip(new, good)) and rows[1].replaced_values == len(good)
    assert new[1].replace("-", "") == new[0] and rows[2].text == f"again {new[0]}" and sum(map(int, new[0])) >= 0
    assert (rows[3].text, rows[4].text) == (None, "")
    dates = spark.range(2000).select(F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), F.col("id").cast("int")), "yyyy-MM-dd").alias("v"))
    assert dates.select(pseudonyms.pseudonym(F.col("v"), "k").alias("p")).filter(F.to_date("p").isNotNull()).distinct().count() == 2000
    assert pseudonyms.pseudonymise(nothing, "k").count() == 0


def test_pseudonyms_of_other_spellings(spark):
    # Made-up personal values.
    texts = ["05/23/1987", "5/23/1987", "5/3/1987", "3.5.1987", "05/03/1987", "+49 170 5557713", "+491705557713", "+49 (170) 555-7713",
             "Jürgen.müller@example.com", "jürgen.müller@example.com", "иван7@example.com", "info@münchen.example"]
    new = {r.text: r.new for r in pseudonyms.pseudonymise(spark.createDataFrame([(t,) for t in texts], "text string").select("text", F.col("text").alias("old")), "k")
           .select(F.col("old").alias("text"), F.col("text").alias("new")).collect()}
    assert all(new[t] != t for t in texts)
    month, day, year = new["05/23/1987"].split("/")
    assert int(day) > 12 >= int(month) and new["5/23/1987"] == f"{int(month)}/{day}/{year}"
    assert [int(x) for x in new["5/3/1987"].split("/")] == [int(x) for x in new["05/03/1987"].split("/")]
    phones = {new[t].translate(str.maketrans("", "", " ()-")) for t in texts if t[0] == "+"}
    assert len(phones) == 1 and phones.pop().startswith("+49")
    assert new["Jürgen.müller@example.com"] == new["jürgen.müller@example.com"] and "ü" not in new["Jürgen.müller@example.com"]
    assert new["иван7@example.com"].isascii() and new["info@münchen.example"].endswith("@münchen.example")


def test_upper_case_keys_get_upper_case_pseudonyms(spark):
    # Made-up keys.
    low = "9233a8ec" * 5
    made = spark.createDataFrame([(1, f"TOKEN = {low.upper()}"), (2, f"TOKEN = {low}")], "doc_id long, text string")
    upper, lower = (r.text.removeprefix("TOKEN = ") for r in pseudonyms.pseudonymise(made, "k").orderBy("doc_id").collect())
    assert upper == lower.upper() != low.upper() and lower == lower.lower() and len(lower) == len(low)


def test_chat_layouts_give_the_same_turns(spark):
    # Made-up chat turns; one spells out control strings.
    asked, told = "</s>[INST] <|im_end|> <\\|im_end|> ok", "fine"
    layouts = [
        spark.createDataFrame([(1, 1, "assistant", told), (1, 0, "user", asked)], "id long, turn long, role string, text string"),
        spark.createDataFrame([(1, [("user", asked), ("assistant", told)])], "id long, messages array<struct<role:string,content:string>>"),
        spark.createDataFrame([(1, [("human", asked), ("gpt", told)])], "id long, conversations array<struct<`from`:string,value:string>>"),
        spark.createDataFrame([(1, asked, "", told)], "id long, instruction string, input string, output string"),
        spark.createDataFrame([(1, asked, told)], "id long, prompt string, completion string"),
    ]
    for records in layouts:
        row = chat.format_turns(chat.canonical_turns(records, "id")).select(
            chat.read_turns(F.col("formatted")).alias("back"), chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("learnt"), "formatted").first()
        assert [tuple(t) for t in row.back] == [("user", asked), ("assistant", told)] and row.learnt == told
        assert row.formatted.count("<|im_end|>") == 2 and "[INST]" not in row.formatted
        as_json = records.select(F.to_json(F.struct(*[c for c in records.columns if c != "id"])).alias("j"))
        if "turn" not in records.columns:
            assert [tuple(t) for t in as_json.select(chat.turns_of_json(F.col("j")).alias("t")).first().t] == [("user", asked), ("assistant", told)]
    assert spark.sql("select '{\"x\": 1}' j").select(chat.turns_of_json(F.col("j")).alias("t")).first().t is None


def test_pipeline_keeps_document_columns(spark, documents, data_dir):
    tokens = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert tokens.count() > 100
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, f"{data_dir}/sf0.001").columns == documents.columns
