"""The corpus pipeline as a whole, on made-up documents."""

import random

import corpus_pipeline
from nutrimart.llm import language, simhash

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, lang_pred int"
STEMS = {"aa": ["bado", "kelu", "mira", "tosa", "venu"], "bb": ["thrin", "gosht", "prew", "slokt", "drump"]}


def documents(spark, named=True):
    pick, rows = random.Random(9), []
    for i in range(60):
        lang = "aa" if i % 3 else "bb"
        text = " ".join(pick.choice(STEMS[lang]) + pick.choice("aeiou") + str(pick.randrange(50)) for _ in range(60))
        rows.append((i, text, lang if named else None, f"s{i % 2}", len(text), f"own {i}", i))
    rows += [(100, rows[0][1], None, "s0", 1, "copy", 0), (101, None, None, None, None, None, None), (102, "12 !", None, "s1", 4, None, None)]
    # One id with two texts: a copy of document 1, and a text found nowhere else.
    rows += [(103, rows[1][1], None, "s1", 1, "copy", 0), (103, rows[2][1][::-1], None, "s1", 1, "its own text", 0)]
    return spark.createDataFrame(rows, DOCS)


def test_documents_keep_their_columns_and_own_texts(spark):
    docs = documents(spark)
    known = language.keep_identified(docs)
    assert known.columns == docs.columns and {r.score for r in known.collect()} == {f"own {i}" for i in range(60)} | {"copy", "its own text"}
    kept = simhash.keep_first(known)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.score) for r in kept.collect()) == sorted([(i, f"own {i}") for i in range(60)] + [(103, "its own text")])


def test_documents_stay_if_none_names_its_language(spark):
    assert {r.doc_id for r in language.keep_identified(documents(spark, named=False)).collect()} == {*range(60), 100, 103}


def test_all_stages_in_a_row(spark, tmp_path):
    documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    rows = tokens.collect()
    assert tokens.columns == ["doc_id", "source", "n_tokens", "ids"] and {r.doc_id for r in rows} <= {*range(60), 103}
    assert len({r.doc_id for r in rows}) > 40 and all(r.n_tokens == len(r.ids) > 0 for r in rows)
    documents(spark).limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
