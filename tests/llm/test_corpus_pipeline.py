"""The stages of the corpus pipeline, one after another, on made-up documents."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.test_documents import words

# Names that the operators use for columns of their own.
CLASHING = ["n_words", "kept", "base_failed", "_row", "size", "source_size", "target", "copies", "taken", "n_hit", "hit_spans",
            "hit_items", "shard", "slot", "component", "_others", "c0", "_salt", "_copy", "word.count", "Text`s"]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good documents, copies, near copies, junk, benchmark passages and a null text, with clashing columns."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    passage = " ".join(words(999, 40, 5_000))
    texts = {k: " ".join(words(k, 80 + k % 40, 5_000)) for k in range(300)}
    texts |= {300 + k: texts[k] for k in range(10)} | {310 + k: texts[k] + " end" for k in range(10)}
    texts |= {400: "too short", 401: "spam " * 400, 402: None, 403: "", 500: f"{texts[7]} {passage}", 501: passage + " " + texts[9]}
    rows = [(k, text, "en" if k % 2 else None, f"s{k % 3}", *(f"{name} {k}" for name in CLASHING)) for k, text in texts.items()]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(
        "`" + name.replace("`", "``") + "` string" for name in CLASHING)
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k < 400), 0) for k in texts], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, {row[0]: row for row in rows}


def test_every_stage_decides_and_leaves_columns_alone(spark, corpus, tmp_path):
    folder, rows = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(str(tmp_path / str(number)))
        docs, names = spark.read.parquet(str(tmp_path / str(number))), docs.columns
        assert docs.columns[:len(names)] == names
        found = docs.collect()
        assert all(tuple(r)[:len(names)] == rows[r.doc_id] for r in found), name
        left[name] = Counter(r.doc_id for r in found)
    good, distinct, clean, mixed, sharded = left.values()
    assert set(good) == set(rows) - {400, 401, 402, 403}
    assert set(distinct) == set(good) - set(range(300, 320)) and set(distinct.values()) == {1}
    assert set(clean) == set(distinct) - {500, 501}
    assert set(mixed) <= set(clean) and max(mixed.values()) <= 3 and mixed != clean
    assert sharded == mixed


def test_shards_are_files_of_their_own_stretch(spark, corpus):
    folder, _ = corpus
    result = corpus_pipeline.run(spark, folder)
    assert result.columns[-2:] == ["shard_", "slot_"]
    places = {}
    for r in result.selectExpr("_metadata.file_name file", "shard_ * 1000000 + slot_ place").collect():
        places.setdefault(r.file, []).append(r.place)
    stretches = sorted((min(p), max(p)) for p in places.values())
    assert all(before[1] < after[0] for before, after in zip(stretches, stretches[1:]))
    assert len({place for p in places.values() for place in p}) == result.count()


def test_no_documents_give_no_corpus(spark, tmp_path):
    for table, schema in (("documents", "doc_id long, text string, lang string, source string, n_chars long"),
                          ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id string, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
