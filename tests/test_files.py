import csv
import random
import statistics

import pytest

from nutrimart.sources import files


def test_numbered_lines_across_splits(spark, tmp_path):
    # Made-up export files; the small split size makes Spark read each file in several ranges.
    folder = tmp_path / "exports"
    folder.mkdir()
    expected = {}
    for name, n in [("a.csv", 2000), ("b.csv", 3)]:
        lines = ["code\tcompleteness"] + [f"{i}\t0.{i % 10}" for i in range(1, n)]
        (folder / name).write_text("\r\n".join(lines) + "\r\n")
        expected.update({(name, i + 1): line for i, line in enumerate(lines)})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = {(r.feed_file, r.line_no): r.line for r in files.read_numbered_lines(spark, str(folder)).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == expected


def test_ingest_export_files(spark, tmp_path):
    from nutrimart.plans import jobs
    from nutrimart.runtime import new_run_dir
    from nutrimart.schema import EXPORT_FEATURES

    folder = tmp_path / "exports"
    folder.mkdir()
    header = "\t".join(["code"] + EXPORT_FEATURES)
    good = "\t".join(["1"] + ["2.0"] * 10)
    gap = "\t".join(["2"] + ["2.0"] * 9 + ["NaN"])
    junk = "\t".join(["3"] + ["<0.5"] + ["2.0"] * 9)
    (folder / "feed.csv").write_text("\n".join([header, good, gap, junk, good]) + "\n")
    run = new_run_dir(spark, "test-ingest-files")
    added = jobs.ingest_export_files(spark, str(folder), f"{run}/facts", run).collect()
    assert len(added) == 2 and all(r.sodium_100g == 2.0 for r in added)
    audit = spark.read.parquet(f"{run}/audit").collect()[0]
    assert (audit.n_lines, audit.n_rejected, audit.n_incomplete, audit.n_loaded) == (4, 1, 1, 2)


def test_delimited_files_keep_all_columns_with_inferred_types(spark, tmp_path):
    # Made-up export: quoted tabs, quotes and line breaks, missing tokens, numbers beyond 64 bits.
    head = ["id", "big", "ratio", "note", "empty", "spaced"]
    rows = [
        ["1", "99999999999999999999", "-Infinity", '"a\tb ""c""\nd"', "", " 1"],
        ["-2", "5", "1.5e3", "N/A", "nan", "2"],
        ["NULL", "6", "7", "x" * 100_000, '""', "3"],
    ]
    (tmp_path / "export.tsv").write_text("\n".join("\t".join(r) for r in [head, *rows]) + "\n")
    found = {r.column_name: r for r in files.profile_export(spark, str(tmp_path)).collect()}
    assert [found[c].ordinal for c in head] == list(range(6)) and all(r.n_rows == 3 for r in found.values())
    assert [found[c].inferred_type for c in head] == ["bigint", "double", "double", "string", "string", "string"]
    assert [found[c].n_present for c in head] == [2, 3, 3, 2, 0, 3]
    typed = files.read_typed(spark, str(tmp_path)).collect()
    assert [r.id for r in typed] == [1, -2, None] and [r.ratio for r in typed] == [float("-inf"), 1500.0, 7.0]
    assert typed[0].note == 'a\tb "c"\nd' and typed[0].spaced == " 1" and typed[2].note == "x" * 100_000


def test_records_across_splits_equal_a_plain_reading(spark, tmp_path):
    # Made-up exports with every kind of quoting; small splits cut through quoted line breaks.
    pick, folder = random.Random(1), tmp_path / "exports"
    folder.mkdir()
    expected = []
    for name, head in [("a.tsv", ["id", "note", "size"]), ("b.tsv", ["size", "id", "note", "more"]), ("c.tsv", ["id"])]:
        rows = []
        for i in range(1500):
            note = "".join(pick.choices(['"', "\n", "\r\n", "\t", "x", "é ", '""'], [1, 2, 1, 1, 9, 3, 1], k=pick.choice([3, 3, 3, 60])))
            rows.append({"id": f"{name}{i}", "note": note, "size": str(i), "more": pick.choice(["", "y"])})
        with open(folder / name, "w", newline="") as file:
            writer = csv.writer(file, delimiter="\t", lineterminator=pick.choice(["\n", "\r\n"]))
            writer.writerows([head, *([row[c] for c in head] for row in rows)])
        expected += [tuple(row[c] if c in head else None for c in ("id", "note", "size", "more")) for row in rows]
    for size in ("900", "20000", "10000000"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            fields = files.read_fields(spark, str(folder), keep_text=("id", "note", "size", "more"))
            got = [tuple(r[c] for c in ("id", "note", "size", "more")) for r in fields.collect()]
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert sorted(got, key=str) == sorted(expected, key=str)


def test_odd_files(spark, tmp_path):
    (tmp_path / "open.tsv").write_text('a\tb\n1\t"never\nclosed\n2\t3\n')
    (tmp_path / "empty.tsv").write_text("")
    assert sorted(map(tuple, files.read_fields(spark, str(tmp_path)).collect())) == [("1", '"never\nclosed\n2')]
    (tmp_path / "twice").mkdir()
    (tmp_path / "twice" / "x.tsv").write_text("a\ta\n1\t2\n")
    with pytest.raises(ValueError):
        files.read_fields(spark, str(tmp_path / "twice"))


def test_onboarding_chooses_columns_and_keeps_them(spark, tmp_path):
    from nutrimart.plans import jobs
    from nutrimart.runtime import new_run_dir

    # Made-up export: "fat" and "kcal" are floating and covered, the others are not.
    first, second = tmp_path / "first", tmp_path / "second"
    first.mkdir(), second.mkdir()
    rows = [(f" {i}", i, i / 2, 100 + i if i % 3 else "", "" if i % 4 else 1.5, "x") for i in range(20)]
    (first / "a.tsv").write_text("\n".join("\t".join(map(str, r)) for r in [("code", "n", "fat", "kcal", "rare", "name"), *rows]))
    (second / "b.tsv").write_text("kcal\tcode\tfat\n7\t007\t1.5\n1e39\tinf\t1\nNA\tgap\t2\n")
    run = new_run_dir(spark, "test-onboard")
    mart = jobs.onboard_export(spark, str(first), f"{run}/features", f"{run}/mart")
    want = {r[0]: [r[2], r[3]] for r in rows if r[3] != ""}
    assert {r.code: r.features for r in mart.collect()} == want
    grown = {r.code: r for r in jobs.onboard_export(spark, str(second), f"{run}/features", f"{run}/mart").collect()}
    want["007"] = [1.5, 7.0]
    assert {code: r.features for code, r in grown.items()} == want
    for j in range(2):
        spread = statistics.stdev(f[j] for f in want.values())
        assert all(r.scaled_features[j] == pytest.approx(r.features[j] / spread) for r in grown.values())


def test_onboarding_splits_the_text_once(spark, tmp_path, monkeypatch):
    from nutrimart.plans import jobs

    read_fields, split = files.read_fields, spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            split.add(batch.num_rows)
            yield batch

    def read(*args, **options):
        fields = read_fields(*args, **options)
        return fields.mapInArrow(counted, fields.schema)

    monkeypatch.setattr(files, "read_fields", read)
    (tmp_path / "export.tsv").write_text("code\tfat\n1\t1.5\n2\t2.5\n3\t4.5\n")
    assert jobs.onboard_export(spark, str(tmp_path / "export.tsv"), f"{tmp_path}/features", f"{tmp_path}/mart").count() == 3
    assert split.value == 3
