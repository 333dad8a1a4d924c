"""Exact duplicates against grouping in plain Python."""

import hashlib

from skymart.llm.exact_dedup import LOWER, UPPER, exact_duplicates, without_exact_duplicates

TEXTS = ["Same", "same", "SAME", "É", "é", None, "", " ", "x" * 200_000, "X" * 200_000, "one", "same"]


def expected(rows):
    norm = [(i, (t or "").translate(str.maketrans(UPPER, LOWER))) for i, t in rows]
    groups = {}
    for i, t in norm:
        groups.setdefault(t, []).append(i)
    out = []
    for i, t in norm:
        keep = max((x for x in groups[t] if x is not None), default=None)
        out.append((i, keep, len(groups[t]), hashlib.sha256(t.encode()).digest()))
    return sorted(out, key=str)


def test_matches_grouping_by_text(spark):
    rows = list(enumerate(TEXTS)) + [(None, "one"), (None, "alone"), (11, "same"), (11, "same")]
    docs = spark.createDataFrame([(i, t, "a", 5) for i, t in rows], "doc_id long, text string, body string, salt int")
    got = exact_duplicates(docs.repartition(5), salts=3).collect()
    assert sorted(((r[0], r[1], r[2], bytes(r[4])) for r in got), key=str) == expected(rows)
    kept = [(bytes(r["text_sha256"])) for r in got if r["kept"]]
    assert len(kept) == len(set(kept)) == len({x[3] for x in expected(rows)})


def test_filter_keeps_one_whole_row_of_each_text(spark):
    rows = [(1, "a", 7), (2, "A", 8), (2, "A", 8), (3, "b", None), (None, None, 1), (None, "c", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id int")
    got = without_exact_duplicates(docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted([rows[1], *rows[3:]], key=str)
    assert without_exact_duplicates(docs.limit(0)).count() == 0
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_documents_table_matches_sql(spark, data_dir):
    import duckdb

    from skymart.llm.exact_dedup import DUPLICATE_DOCUMENTS_SQL, duplicate_documents

    for folder in ("sf0.01", "odd"):
        got = sorted(map(tuple, duplicate_documents(spark, f"{data_dir}/{folder}").collect()), key=str)
        con = duckdb.connect()
        con.sql(f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/{folder}/documents.parquet'")
        assert got == sorted(con.sql(DUPLICATE_DOCUMENTS_SQL).fetchall(), key=str)
