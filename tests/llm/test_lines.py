import hashlib

import duckdb

from lattix.llm.lines import DOCUMENT_LINES_SQL, document_lines, drop_repeated_lines


def test_equals_the_sql(spark, sf_small):
    db = duckdb.connect()
    db.execute(f"CREATE VIEW documents AS FROM '{sf_small}/documents.parquet'")
    found = {tuple(r) for r in document_lines(spark, sf_small).collect()}
    assert found == set(db.execute(DOCUMENT_LINES_SQL).fetchall())


def test_odd_rows(spark):
    notice = "All rights reserved"
    rows = [
        (3, f"one\n  {notice.upper()}\t\nend", "x"),
        (1, f"{notice}\n{notice}\nshort\n", "x"),
        (2, "short\nshort", None),
        (2, f"another text of this id\n{notice}", None),
        (None, f"{notice}\nwithout an id", "x"),
        (4, None, "x"),
        (5, "", "x"),
        (6, "only here, twice\nonly here, twice", "x"),
    ]
    # Columns named like those worked with must not get in the way.
    docs = spark.createDataFrame(rows + rows[:1], "doc_id bigint, text string, places string")
    found = sorted((tuple(r) for r in drop_repeated_lines(docs).collect()), key=str)
    expected = [
        (1, f"{notice}\n{notice}\nshort\n", 4, 0),
        (2, "another text of this id", 2, 1),
        (2, "short\nshort", 2, 0),
        (3, "one\nend", 3, 1),
        (3, "one\nend", 3, 1),
        (4, "", 1, 0),
        (5, "", 1, 0),
        (6, "only here, twice\nonly here, twice", 2, 0),
        (None, "without an id", 2, 1),
    ]
    assert found == sorted(expected, key=str)
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_more_documents_and_common_lines(spark):
    # One line in every document, others in two or three each.
    texts = {n: f"a line that all documents hold\nline number {n // 3} of three\nline number {n // 2} of two" for n in range(3000)}
    kept = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id int, text string"), 3).collect()}
    for n, text in texts.items():
        lines = text.split("\n")
        stays = [n == 0, n % 3 == 0, True]
        assert kept[n] == "\n".join(line for line, stay in zip(lines, stays) if stay)


def test_digest_is_of_the_kept_text(spark, sf_small):
    kept = {r.doc_id: r.text for r in drop_repeated_lines(spark.read.parquet(f"{sf_small}/documents.parquet")).collect()}
    for r in document_lines(spark, sf_small).collect():
        assert r.kept_sha256 == hashlib.sha256(kept[r.doc_id].encode()).hexdigest()
