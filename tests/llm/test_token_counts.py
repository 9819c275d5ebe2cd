"""Token-length histogram compared with plain sums. The vocabulary is made up: single bytes and a few merges."""

import base64

import pytest
import tiktoken

from storeline.llm import token_counts


@pytest.fixture(scope="module")
def vocabulary(tmp_path_factory):
    tokens = [bytes([b]) for b in range(256)] + [b"ab", b"abab", b" a", b"cd"]
    path = tmp_path_factory.mktemp("vocabulary") / "bytes.tiktoken"
    path.write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % rank for rank, t in enumerate(tokens)))
    return str(path)


def test_histogram_answers_every_limit(spark, vocabulary):
    texts = ["abab", "ab", "", None, "cd cd", "x" * 5000, "abab", "é", "abab abab"]
    lengths = [1, 1, 0, 0, 3, 5000, 1, 2, 3]
    docs = spark.createDataFrame([(t, "kept") for t in texts], "text string, documents string")
    histogram = token_counts.length_histogram(docs, vocabulary).cache()
    rows = {r.n_tokens: r for r in histogram.collect()}
    assert set(rows) == set(lengths)
    for limit, r in rows.items():
        assert r.documents == lengths.count(limit)
        assert r.longer_documents == sum(n > limit for n in lengths)
        assert r.kept_tokens == sum(min(n, limit) for n in lengths)
        assert r.cut_tokens == sum(max(n - limit, 0) for n in lengths)
        assert r.share_within == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))
    for limit in (0, 3, 100, 10_000):
        assert token_counts.kept_at(histogram, limit) == sum(min(n, limit) for n in lengths)
    assert token_counts.length_quantile(histogram, 0.5) == sorted(lengths)[len(lengths) // 2]
    assert token_counts.length_histogram(docs.limit(0), vocabulary).count() == 0


@pytest.mark.parametrize("text", ["{}", "ab{}", "{}ab", "ab{}cd ab{}", "ab{} cd", "{}\n", "ab{}'s", "{}1", "é\n{}漢"])
@pytest.mark.parametrize("space", [" ", "\n", " \t", "　 ", "\x1c"])
def test_long_white_space_has_the_tokens_of_the_pattern(text, space):
    ranks = {bytes([b]): b for b in range(256)} | {b"  ": 256, b"    ": 257, b" \n": 258, b"ab": 259, b" a": 260}
    encoding, unsplit = (tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
                         for pattern in (token_counts.PATTERN, r"[\s\S]+"))
    text = text.replace("{}", space * 15_001)
    assert token_counts.count_tokens(text, encoding, unsplit) == len(encoding.encode_ordinary(text))


def test_millions_of_spaces_are_counted(spark, vocabulary):
    docs = spark.createDataFrame([(" " * 3_000_000 + "cd",), ("ab" + "\n" * 3_000_000,)], "text string")
    assert [(r.n_tokens, r.documents) for r in token_counts.length_histogram(docs, vocabulary).collect()] == [(3_000_001, 2)]
