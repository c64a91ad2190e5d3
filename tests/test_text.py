import unicodedata
from collections import Counter


from nutrimart.operators import text


def _lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id bigint, value string")


def test_tokenize_keeps_empty_tokens_and_tabs(spark):
    df = _lines(spark, ["a  b ", "", "a\tb", "x\r"])
    out = {}
    for r in text.tokenize(df).collect():
        out.setdefault(r.line_id, []).append((r.position, r.word))
    assert [w for _, w in sorted(out[0])] == ["a", "", "b", ""]
    assert [w for _, w in sorted(out[1])] == [""]
    assert [w for _, w in sorted(out[2])] == ["a\tb"]
    assert [w for _, w in sorted(out[3])] == ["x"]


def test_word_count_law_and_exact_comparison(spark):
    composed, decomposed = "café", unicodedata.normalize("NFD", "café")
    values = ["rice beans", "rice rice lentils rice", f"{composed} {decomposed}  x", "beans rice\r"]
    counts = {r.word: r["count"] for r in text.word_count(_lines(spark, values)).collect()}
    assert counts["rice"] == 5 and counts["beans"] == 2 and counts["lentils"] == 1
    assert counts[composed] == 1 and counts[decomposed] == 1 and counts[""] == 1
    n_spaces = sum(v.rstrip("\r").count(" ") for v in values)
    assert sum(counts.values()) == len(values) + n_spaces
    totals = text.token_totals(_lines(spark, values)).collect()[0]
    assert (totals.n_lines, totals.n_tokens, totals.n_empty_tokens) == (4, len(values) + n_spaces, 1)
    assert totals.n_distinct == len(counts)


def test_casefolded_count(spark):
    decomposed = unicodedata.normalize("NFD", "ÉPICES")
    values = [f"Sugar sugar\t{decomposed}", "  SUGAR,\r", "épices", ""]
    got = {r.word: (r["count"], r.n_lines) for r in text.casefolded_word_count(_lines(spark, values)).collect()}
    assert got == {"sugar": (2, 1), "épices": (2, 2), "sugar,": (1, 1)}


def test_top_words_ties_by_word(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "word string, count bigint")
    out = [(r.rank, r.word) for r in text.top_words(counts, 3).collect()]
    assert out == [(1, "c"), (2, "a"), (3, "b")]


def test_frequent_words_guarantees(spark):
    # Made-up token stream: a few heavy words and a long tail, spread over partitions.
    words = ["w0"] * 500 + ["w1"] * 120 + ["w2"] * 30 + [f"t{i}" for i in range(4000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(4)
    support, error = 0.02, 0.005
    out = {r.word: r.est_count for r in text.approx_frequent_words(df, support, error).collect()}
    true = Counter(words)
    n = len(words)
    for w, c in true.items():
        if c >= support * n:
            assert w in out
    for w, est in out.items():
        assert true[w] >= (support - error) * n
        assert true[w] <= est <= true[w] + error * n


def test_lines_per_file(spark):
    df = spark.createDataFrame(
        [("f", 1, "ab"), ("f", 2, ""), ("f", 3, " \t"), ("f", 4, "\r"), ("g", 9, "éx\r")],
        "source_file string, line_no int, value string",
    )
    out = {r.source_file: r for r in text.lines_per_file(df).collect()}
    f = out["f"]
    assert (f.n_lines, f.n_empty, f.n_blank, f.n_chars, f.max_line_no) == (4, 2, 1, 4, 4)
    assert out["g"].n_chars == 2


def test_word_count_files_reads_text(spark, tmp_path):
    path = tmp_path / "input.txt"
    path.write_text("oats salt\nhoney oats oats rye\nsalt oats oats")
    got = {r.word: r["count"] for r in text.word_count_files(spark, str(path)).collect()}
    assert got == {"oats": 5, "salt": 2, "honey": 1, "rye": 1}
