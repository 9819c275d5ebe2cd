"""Operators on documents, compared with plain loops over small made-up rows."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from storeline.llm import decontamination, language, mixing, near_duplicates, quality_rules, sharding, toxicity
from storeline.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, size string, _note string"


def words(seed, count, vocabulary=400):
    state, out = seed * 7919 + 1, []
    for _ in range(count):
        state = (state * 1103515245 + 12345) % 2**31
        out.append(f"w{state // 65536 % vocabulary}")
    return out


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: null and empty texts, repeated rows, one long text, a hot source, columns with clashing names."""
    rows = [(i, " ".join(words(i, 20 + i % 90)), "en" if i % 3 else "de", "hot" if i % 2 else f"s{i % 5}", "x", None)
            for i in range(120)]
    near = words(5, 25)
    near[3] = "changed"
    rows += [(200, " ".join(near), "en", None, None, "n"), (201, None, None, None, None, None), (202, "", "en", "s1", "", ""),
             (203, " \t\n ", "en", "s1", None, None), (None, "no id here", None, "s2", None, None),
             (204, "Ünïcode ß 漢字 " * 4000, "de", "s3", None, None), (205, "one two", "en", "s4", None, None)]
    rows += [rows[7]] * 3 + [(300 + k, rows[9][1].upper(), "en", "hot", None, None) for k in range(4)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_meets_capped_targets(spark, docs):
    mixed = mixing.mix_sources(docs).collect()
    assert len(mixed) == docs.count()
    sizes, targets, taken, longest = Counter(), {}, Counter(), Counter()
    for r in mixed:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        sizes[r.source] += r.size
        targets[r.source] = r.target
        taken[r.source] += r.taken
        longest[r.source] = max(longest[r.source], r.size)
        assert r.taken <= 3 * r.size and r._note in (None, "", "n")
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    level = max(targets[s] / weight[s] for s in order)
    for s in order:
        assert targets[s] == pytest.approx(min(3 * sizes[s], level * weight[s]))
        assert abs(taken[s] - targets[s]) <= longest[s]
    assert sorted(map(str, mixing.mix_sources(docs.repartition(7)).select("doc_id", "taken").collect())) \
        == sorted(map(str, [r for r in mixing.mix_sources(docs).select("doc_id", "taken").collect()]))
    assert mixing.repeat_documents(mixing.mix_sources(docs)).count() == sum(r.copies for r in mixed)
    assert mixing.mix_sources(empty(spark)).count() == 0


def test_hilbert_curve_never_jumps():
    for dimensions, bits in ((2, 3), (3, 2), (3, 3)):
        cells = {p: c for c, p in enumerate(sharding.hilbert_positions(dimensions, bits))}
        assert sorted(cells) == list(range(1 << dimensions * bits))
        axes = [[c >> bits * d & (1 << bits) - 1 for d in range(dimensions)] for _, c in sorted(cells.items())]
        assert all(sum(abs(x - y) for x, y in zip(a, b)) == 1 for a, b in zip(axes, axes[1:]))


def test_shards_are_even_and_gapless(spark, docs):
    for shards in (1, 5, 16):
        slots = defaultdict(list)
        for r in sharding.shard_documents(docs, shards).collect():
            slots[r.shard].append(r.slot)
            assert r["size"] == len((r.text or "").encode()) + 1
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        counts = [len(slots[k]) for k in range(shards)]
        assert sum(counts) == docs.count() and max(counts) - min(counts) <= 1
    assert sharding.shard_documents(empty(spark)).count() == 0


def test_text_statistics_equal_a_loop(spark, docs):
    extra = spark.createDataFrame([(900, "a b c a b c x\nline\n \nline\nline #$ <b>", None, None, None, None),
                                   (901, "z z z z z z", None, None, None, None)], SCHEMA)
    for r in quality_rules.describe_texts(docs.unionByName(extra)).collect():
        text = r.text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(found), sum(map(len, found)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            len(repeated))


def test_rules_learn_what_marks_bad_texts(spark):
    rows = [(i, " ".join(w + ("$$" if i % 4 == 0 else "") for w in words(i, 60)), i % 4 != 0) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    labels = table.where("doc_id < 300").select("doc_id", F.col("good").cast("int").alias("quality"))
    rules = quality_rules.fit_quality_rules(table, labels)
    kept = {r.doc_id for r in quality_rules.keep_good(table, rules).collect()}
    assert kept == {i for i, _, good in rows if good}
    assert quality_rules.fit_quality_rules(table, labels.where("quality = 1")) == []


def test_contamination_equals_a_loop(spark, docs):
    items = [("a", " ".join(words(3, 40))), ("b", "one TWO"), ("c", None), ("d", "..."), (None, " ".join(words(8, 15))),
             ("e", " ".join(words(9, 13)))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = []
    for row in docs.collect():
        own, hit, found = split(row.text), set(), set()
        for item, text in items:
            phrase = split(text)
            width = min(13, len(phrase))
            windows = {tuple(phrase[i:i + width]) for i in range(len(phrase) - width + 1)} if phrase else set()
            for i in range(len(own) - width + 1) if windows else ():
                if tuple(own[i:i + width]) in windows:
                    hit |= set(range(i, i + width))
                    found |= {item} - {None}
        want.append((row.doc_id, len(own), len(hit), sorted(found)))
    for block in (8_000_000, 100):
        got = decontamination.find_contamination(docs, benchmark, block_bytes=block)
        rows = [tuple(r) for r in got.select("doc_id", "n_words", "n_hit", "hit_items").collect()]
        assert sorted(map(str, rows)) == sorted(map(str, want))
    assert any(w[2] for w in want)
    assert decontamination.find_contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates_equal_all_pairs(spark, docs):
    chain = words(77, 200)
    rows = []
    for k in range(12):
        rows.append((1000 + k, " ".join(chain), None, None, None, None))
        chain = chain[4:] + words(500 + k, 4)
    table = docs.unionByName(spark.createDataFrame(rows, SCHEMA))
    held = [(r.doc_id, shingles(r.text)) for r in table.collect()]
    root = list(range(len(held)))
    for i, (_, a) in enumerate(held):
        for j, (_, b) in enumerate(held[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    lowest = {r: min((d for (d, _), q in zip(held, root) if q == r and d is not None), default=None) for r in set(root)}
    want = sorted(str((d, len(s), lowest[r] if s else d)) for (d, s), r in zip(held, root))
    found = near_duplicates.find_near_duplicates(table)
    got = sorted(str(tuple(r)) for r in found.select("doc_id", "n_shingles", "component_id").collect())
    assert got == want
    kept = near_duplicates.keep_one_per_group(table)
    assert kept.columns == table.columns
    assert kept.count() == len({r for (_, s), r in zip(held, root) if s}) + sum(not s for _, s in held)
    assert near_duplicates.find_near_duplicates(empty(spark)).count() == 0


def test_large_groups_are_searched_in_blocks(spark):
    """Forty texts that differ in one word each, searched eight at a time, stay one group."""
    base = words(1, 120)
    rows = [(k, " ".join(base[:k] + [f"x{k}"] + base[k + 1:])) for k in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    describe = F.pandas_udf(near_duplicates.describe_sets, "class long, n_shingles long")
    sets = table.select("doc_id", F.xxhash64("text").alias("text_hash"), describe("text").alias("s")) \
        .select("doc_id", "text_hash", "s.*")
    links = near_duplicates.similar_classes(table, sets, group=8)
    assert connected_components(links).groupBy("component").count().collect()[0]["count"] == 40


def test_divide_skip_counts_every_list():
    lists = [sorted({(k * m) % 50 for m in range(1, 3 + k)}) for k in range(1, 30)]
    held = Counter(x for entries in lists for x in entries)
    for needed in range(1, 20):
        arrays = [np.array(entries) for entries in sorted(lists, key=len)]
        members, counts = near_duplicates.divide_skip(arrays, needed)
        assert dict(zip(members.tolist(), counts.tolist())) == {x: n for x, n in held.items() if n >= needed}


def test_languages_and_texts_without_letters(spark):
    """Made-up languages that differ in their syllables."""
    make = lambda lang, i: " ".join({"aa": "ka", "bb": "zu"}[lang] + w for w in words(i, 30))
    rows = [(i, make("aa" if i % 2 else "bb", i), "aa" if i % 2 else "bb") for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_languages(table.where("doc_id < 60"))
    odd = spark.createDataFrame([(900, None, None), (901, "", None), (902, "12 !?", None)], table.schema)
    found = table.unionByName(odd).select("doc_id", "lang", language.identify(spark, model)("text").alias("f")).collect()
    assert all(r.f.lang == (r.lang or "und") and 0 <= r.f.cosine <= 1 for r in found)
    nothing = language.train_languages(table.limit(0))
    assert {r[0] for r in table.select(language.identify(spark, nothing)("text").alias("f")).select("f.lang").collect()} \
        == {"und"}


def test_a_language_of_copies_is_learned(spark):
    """Made-up languages; nearly all texts of one are copies of a single text."""
    rows = [("ka kalo kami kaso", "aa")] * 2000 + [(" ".join("zu" + w for w in words(i, 30)), "bb") for i in range(60)]
    table = spark.createDataFrame(rows, "text string, lang string")
    model = language.train_languages(table, per_language=20)
    assert set(model.languages) == {"aa", "bb"}
    found = table.select("lang", language.identify(spark, model)("text").alias("f")).where("lang != f.lang")
    assert found.count() == 0


def test_toxic_words_are_told_from_ordinary_ones(spark):
    """Made-up insults in every fourth text; texts kept from training are scored."""
    insults = ["grumblefoot", "snotbeard", "wartface"]
    rows = [(i, " ".join(words(i, 80) + ([insults[i % 3], insults[i // 3 % 3]] if i % 4 == 0 else []))) for i in range(900)]
    rows += [(2000, None), (2001, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = table.where("doc_id < 600").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.train_toxicity(table, labels)
    scores = {r[0]: r[1] for r in table.select("doc_id", toxicity.toxicity_score(F.col("text"), model)).collect()}
    held = range(600, 900)
    assert sum((scores[i] >= 0.7) == (i % 4 == 0) for i in held) >= 0.97 * len(held)
    assert scores[2000] == scores[2001] < 0.3
    assert toxicity.train_toxicity(table, labels.where("toxic = 0")).toxic == []


def letter_words(seed, count):
    """Ordinary made-up words of one to three letters."""
    return [w[1:].translate(str.maketrans("0123456789", "aeioubdfgk")) for w in words(seed, count)]


def right_verdicts(spark, texts):
    """Share of the last third of ``texts`` told apart; every fourth text is toxic."""
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = len(texts) * 2 // 3
    labels = table.where(F.col("doc_id") < known).select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.train_toxicity(table, labels)
    held = table.where(F.col("doc_id") >= known).select("doc_id", toxicity.toxicity_score(F.col("text"), model)).collect()
    return sum((score >= 0.7) == (i % 4 == 0) for i, score in held) / len(held)


def test_short_insults_are_learned(spark):
    """A made-up insult of two or three letters is the only sign of a toxic text."""
    assert right_verdicts(spark, [" ".join(letter_words(i, 80) + [["zug", "qx"][i // 4 % 2]] * (i % 4 == 0))
                                  for i in range(900)]) >= 0.97


def test_insults_are_found_anywhere_in_text_without_spaces(spark):
    """Made-up sentences in Chinese characters and in letters without spaces; the insult stands late in them."""
    def han(i):
        return "".join(chr(0x4E00 + 37 * int(w[1:])) for w in words(i, 80))

    def run(i):
        return "".join(letter_words(i, 80))

    for make, insults in ((han, ["\u7b28\u86cb", "\u5e9f\u7269\u4e00"]), (run, ["grumblefoot", "snotbeard"])):
        texts = [make(i) for i in range(900)]
        for i in range(0, 900, 4):
            at = 30 + i % 41
            texts[i] = texts[i][:at] + insults[i // 4 % 2] + texts[i][at:]
        assert right_verdicts(spark, texts) >= 0.9


def test_windows_cover_long_words():
    for size in range(1, 200):
        word = bytes(range(size))
        assert set(b"".join(toxicity.windows(word))) == set(word)
        assert all(any(word[at:at + 20] in w for w in toxicity.windows(word)) for at in range(size))
