"""Sources and sinks: exact round trips, city folders by true name, file discovery, replay, numbering."""

from __future__ import annotations

import gzip
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gapmap.operators.links import dataset_links, download_targets, existing_targets, page_links
from gapmap.operators.ordering import number_rows
from gapmap.plans import replay
from gapmap.sources import readers, versions, writers
from support import assert_same_rows


def test_csv_keeps_commas_line_breaks_and_quotes(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up lodging review with a comma, a CR LF, a doubled quote and surrounding spaces.
    comment = '  Great stay, "really"\r\nwould return  '
    path = os.path.join(folder, "reviews.csv.gz")
    with gzip.open(path, "wt", newline="") as f:
        f.write("listing_id,id,date,reviewer_id,reviewer_name,comments\n")
        f.write('1,10,2020-01-02,5,Ann,"' + comment.replace('"', '""') + '"\n')
        f.write("2,11,2020-01-03,6,Bob,\n")
    rows = readers.read_stay_reviews_csv(spark, path).collect()
    assert len(rows) == 2
    assert rows[0].comments == comment and rows[1].comments is None


def test_files_of_others_stay_when_a_result_is_replaced(spark):
    folder = tempfile.mkdtemp(prefix="keep-")
    with open(f"{folder}/notes.txt", "w") as f:
        f.write("not ours")
    for i in range(5):
        writers.write_csv_snapshot(spark.range(i, i + 1), folder)
        assert [r.id for r in readers.read_csv_snapshot(spark, folder).collect()] == [i]
    assert len(os.listdir(folder)) == 3 and open(f"{folder}/notes.txt").read() == "not ours"


def test_results_of_other_processes_are_replaced_but_not_removed(spark):
    folder = tempfile.mkdtemp(prefix="other-")
    writers.write_parquet(spark.range(3), folder)
    versions._WRITTEN.clear()  # as another process would start
    for i in range(4):
        writers.write_parquet(spark.range(i), folder)
    assert writers.read_written(spark, folder).count() == 3
    assert len(os.listdir(folder)) == 3


def test_an_unfinished_version_is_never_read(spark):
    folder = tempfile.mkdtemp(prefix="half-")
    unfinished = versions.new_version(spark, folder)
    spark.range(9).write.parquet(unfinished)
    os.remove(f"{unfinished}/_SUCCESS")
    with pytest.raises(FileNotFoundError):
        versions.current_version(spark, folder)
    writers.write_parquet(spark.range(2), folder)
    os.makedirs(versions.new_version(spark, folder))
    assert writers.read_written(spark, folder).count() == 2


def test_snapshot_is_one_csv_file_and_reads_back(spark):
    folder = tempfile.mkdtemp(prefix="snap-")
    df = spark.createDataFrame([(1, "a, b", 1.25), (2, 'say "hi"\nbye', None)], "k int, s string, v double")
    writers.write_csv_snapshot(df, f"{folder}/snap")
    writers.write_csv_snapshot(df.where("k = 1"), f"{folder}/snap")
    files = [f for f in os.listdir(versions.current_version(spark, f"{folder}/snap")) if f.endswith(".csv")]
    assert len(files) == 1
    back = readers.read_csv_snapshot(spark, f"{folder}/snap").collect()
    assert [(r.k, r.s, r.v) for r in back] == [(1, "a, b", 1.25)]


def test_city_folders_keep_true_names_apart(spark):
    folder = tempfile.mkdtemp(prefix="lines-") + "/out"
    df = spark.createDataFrame([("a/b", "x"), ("a_b", "y"), ("a_b", "z"), ("A B", "w")], "city string, v string")
    lines = df.select("city", writers.json_line(df, ["v"]).alias("value"))
    assert writers.write_lines(lines, folder, "city") == 4
    counts = writers.partition_counts(spark, folder, "text", "city").collect()
    assert {r.part: r.rows for r in counts} == {"a/b": 1, "a_b": 2, "A B": 1}
    back = readers.read_folders_text(spark, folder, "city")
    got = sorted((r.city, json.loads(r.value)["v"]) for r in back.collect())
    assert got == [("A B", "w"), ("a/b", "x"), ("a_b", "y"), ("a_b", "z")]


def test_review_json_lines_read_by_declared_schema(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    # Made-up review lines, some broken on purpose.
    lines = [
        json.dumps({"review_id": "r1", "stars": 4, "text": "café  x", "extra": 1}),
        json.dumps({"review_id": 7, "stars": "five", "useful": 2.0}),
        '{"review_id": "r3", "stars": ',
        "not json",
        "",
        json.dumps({"Review_Id": "r5"}),
    ]
    with open(os.path.join(folder, "part.json"), "w") as f:
        f.write("\n".join(lines) + "\n")
    rows = readers.read_reviews_json(spark, folder).collect()
    assert len(rows) == len(lines)
    by_pos = [(r.review_id, r.stars, r.useful, r.text) for r in rows]
    assert by_pos[0] == ("r1", 4.0, None, "café  x")
    assert by_pos[1] == (None, None, 2.0, None)
    assert all(v is None for row in by_pos[2:] for v in row)


def test_empty_entity_files_are_found(spark):
    root = tempfile.mkdtemp(prefix="tree +%-")
    for path, text in {"a b/tip.json": "", "tip.json": "{}\n\n{}\n", "x/y/old_tip.json": "\n", "photo.json": "", "notes.txt": "{}"}.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "w") as f:
            f.write(text)
    got = {tuple(r) for r in readers.entity_files(spark, root, ["tip", "photo", "user"]).collect()}
    assert got == {("tip", "a b/tip.json", 0), ("tip", "tip.json", 2), ("tip", "x/y/old_tip.json", 0), ("photo", "photo.json", 0), ("user", None, 0)}


def test_entity_files_found_at_any_depth(spark):
    root = tempfile.mkdtemp(prefix="tree-")
    layout = {"business.json": 3, "a/b/yelp_review.json": 2, "c/review.json": 1, "d/x_user.json": 0}
    for rel, n in layout.items():
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "w") as f:
            f.write("".join(json.dumps({"i": i}) + "\n" for i in range(n)) + "\n")
    got = {(r.entity, r.path): r.records for r in readers.entity_files(spark, root).collect()}
    assert got[("business", "business.json")] == 3
    assert got[("review", "a/b/yelp_review.json")] == 2 and got[("review", "c/review.json")] == 1
    assert got[("photo", None)] == 0 and got[("tip", None)] == 0


def test_replay_numbers_in_date_order_and_round_trips(spark, sf001):
    reviews = spark.read.parquet(f"{sf001}/review.parquet")
    messages = replay.replay_messages(reviews)
    rows = messages.orderBy("seq").collect()
    assert [r.seq for r in rows] == list(range(reviews.count()))
    decoded = messages.select(F.from_json("value", reviews.schema).alias("m")).select("m.*")
    assert_same_rows(decoded, reviews.collect())
    dates = [json.loads(r.value)["date"] for r in rows]
    known = [d for d in dates if d is not None]
    assert known == sorted(known) and all(d is None for d in dates[len(known):])
    stamps = {json.loads(r.value)["stream_timestamp"] for r in rows}
    assert stamps == {"2024-03-01T00:00:00.000000"}


def test_number_rows_is_gap_free(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("k", (F.col("id") * 7919) % 1000)
    got = number_rows(df, ["k"]).orderBy("seq").collect()
    assert [r.seq for r in got] == list(range(1000)) and [r.k for r in got] == list(range(1000))


# A made-up link page: a heading without its own table, odd suffixes and a mirror.
PAGE = """<html><body>
<h3>Alpha, ON, Canada</h3>
<table><tr><td><a href="http://x/alpha/a.csv">a</a></td><td><a href="http://x/alpha/a.csv.gz">b</a></td>
<td><a href="http://x/alpha/a.geojson">c</a></td><td><a href="http://x/alpha/a.csv?x=1">d</a></td>
<td><a href="http://x/alpha/A.CSV">e</a></td></tr></table>
<h3>Beta, TN, United States</h3>
<h3>Gamma, France</h3>
<table><tr><td><a href="http://x/beta/b.csv">f</a></td><td><a href="http://mirror/beta/b.csv">g</a></td></tr></table>
<h3>Delta, Canada</h3><table><tr><td>no links</td></tr></table>
</body></html>"""


def test_page_links_follow_sibling_tables():
    links = page_links(PAGE)
    beta = [h for _, c, _, h in links if c.startswith("Beta")]
    assert beta == ["http://x/beta/b.csv", "http://mirror/beta/b.csv"]
    assert not [c for _, c, _, _ in links if "Gamma" in c]


def test_dataset_links_and_targets(spark):
    pages = spark.createDataFrame([(1, "u", PAGE)], "page_id long, url string, html string")
    links = dataset_links(pages)
    kept = sorted((r.city, r.position, r.url) for r in links.collect())
    assert kept == [
        ("Alpha, ON, Canada", 0, "http://x/alpha/a.csv"), ("Alpha, ON, Canada", 1, "http://x/alpha/a.csv.gz"),
        ("Beta, TN, United States", 0, "http://x/beta/b.csv"), ("Beta, TN, United States", 1, "http://mirror/beta/b.csv"),
    ]
    targets = download_targets(links, existing_targets(spark, ["Alpha_ON_Canada/a.csv"])).collect()
    assert sorted((r.target, r.url) for r in targets) == [
        ("Alpha_ON_Canada/a.csv.gz", "http://x/alpha/a.csv.gz"),
        ("Beta_TN_United_States/b.csv", "http://x/beta/b.csv"),
    ]


def test_published_files_follow_seq_order(spark, sf001):
    reviews = spark.read.parquet(f"{sf001}/review.parquet")
    messages = replay.replay_messages(reviews)
    sink = tempfile.mkdtemp(prefix="sink-") + "/messages"
    replay.publish(messages, sink)
    files = sorted(f for f in os.listdir(sink) if f.startswith("part-"))
    values = [line.rstrip("\n") for f in files for line in open(os.path.join(sink, f), encoding="utf-8")]
    by_seq = [r.value for r in messages.orderBy("seq").collect()]
    assert values == by_seq
