"""Streaming jobs: equal to their batch versions, and exactly once across restarts."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from meadow.plans import intake_jobs, model_jobs, request_jobs, specimen_jobs, stream_jobs, text_jobs
from meadow.session import input_folder
from meadow.streaming import jobs
from meadow.streaming.runner import latest_per_key, read_replaced, replace_table, table_stream
from tests.oracle import normalized


def _same(a, b):
    assert normalized([tuple(r) for r in a.collect()]) == normalized([tuple(r) for r in b.collect()])


@pytest.mark.parametrize(
    "streamed, batch",
    [
        (stream_jobs.streaming_species_counts, specimen_jobs.species_counts),
        (stream_jobs.streaming_word_counts, lambda s, d: text_jobs.word_length_totals(s, d).drop("total_length")),
        (stream_jobs.streaming_word_length_average, text_jobs.word_length_average),
        (stream_jobs.streaming_site_url_lookup, request_jobs.site_url_lookup),
    ],
)
def test_stream_equals_batch(spark, odd_dir, streamed, batch):
    _same(streamed(spark, odd_dir), batch(spark, odd_dir))


def test_rerun_reads_no_row_twice(spark, odd_dir):
    first = stream_jobs.streaming_site_url_lookup(spark, odd_dir).count()
    assert stream_jobs.streaming_site_url_lookup(spark, odd_dir).count() == first


def test_scoring_matches_batch(spark, small_dir):
    streamed = {r.specimen_id: r.predicted_species for r in stream_jobs.streaming_specimen_scoring(spark, small_dir).collect()}
    batch = {r.specimen_id: r.predicted_species for r in model_jobs.tree_model_batch_scoring(spark, small_dir).collect()}
    assert streamed == batch



def _metrics_by_hand(pairs):
    """Accuracy and weighted F1/precision/recall from (true, predicted) pairs, in plain Python."""
    total = len(pairs)
    labels = {t for t, _ in pairs}
    accuracy = sum(t == p for t, p in pairs) / total
    f1 = precision = 0.0
    for c in labels:
        n = sum(t == c for t, _ in pairs)
        p = sum(q == c for _, q in pairs)
        tp = sum(t == c and q == c for t, q in pairs)
        f1 += n / total * (2 * tp / (n + p))
        precision += n / total * (tp / p if p else 0.0)
    return accuracy, f1, precision, accuracy, total


def test_stream_metrics_match_plain_python(spark, small_dir):
    from meadow.plans import model_jobs

    streamed = stream_jobs.tree_model_stream_metrics(spark, small_dir).collect()
    model = stream_jobs.saved_tree(spark, small_dir)
    labelled = spark.read.parquet(f"{small_dir}/specimens.parquet").dropna(subset=[*model_jobs.MEASURES, "species"])
    pairs = [(r.species, r.predicted_species) for r in model.transform(labelled).collect()]
    assert len(streamed) == 1
    assert tuple(streamed[0]) == pytest.approx(_metrics_by_hand(pairs))


def test_stream_metrics_rerun_counts_no_row_twice(spark, small_dir):
    first = stream_jobs.tree_model_stream_metrics(spark, small_dir).collect()
    assert stream_jobs.tree_model_stream_metrics(spark, small_dir).collect() == first


def _write(folder, name, rows, schema):
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), f"{folder}/{name}")


LINE_SCHEMA = pa.schema([("line", pa.string())])


def test_word_counts_survive_restart(spark, tmp_path):
    # made-up corpus arriving in three files, with a stop after the first two
    src = tmp_path / "in"
    src.mkdir()
    _write(src, "doc_lines.parquet", [{"line": "a b"}, {"line": ""}], LINE_SCHEMA)
    _write(src, "doc_lines-1.parquet", [{"line": "a  c "}], LINE_SCHEMA)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    jobs.word_counts(table_stream(spark, str(src), "doc_lines"), out, ck)
    assert dict(read_replaced(spark, out).collect()) == {"a": 2, "b": 1, "": 2, "c": 1}
    _write(src, "doc_lines-2.parquet", [{"line": "   "}, {"line": "b"}], LINE_SCHEMA)
    jobs.word_counts(table_stream(spark, str(src), "doc_lines"), out, ck)
    assert dict(read_replaced(spark, out).collect()) == {"a": 2, "b": 2, "": 2, "c": 1}
    totals = str(tmp_path / "totals")
    jobs.word_length_totals(table_stream(spark, str(src), "doc_lines"), totals, str(tmp_path / "ck2"))
    assert tuple(read_replaced(spark, totals).first()) == (7, 5, 5 / 7)


REQUEST_SCHEMA = pa.schema(
    [
        ("request_id", pa.int64()),
        ("site_name", pa.string()),
        ("path", pa.string()),
        ("bytes", pa.int64()),
        ("requested_at", pa.timestamp("us", tz="UTC")),
        ("logged_at", pa.timestamp("us", tz="UTC")),
    ]
)


def _request(rid, site, requested, delay_hours):
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=requested)
    return {
        "request_id": rid, "site_name": site, "path": "/", "bytes": 1,
        "requested_at": t, "logged_at": t + dt.timedelta(hours=delay_hours),
    }


def test_hourly_counts_keep_late_rows_and_drop_repeats(spark, tmp_path):
    # made-up request log: repeats across files and rows logged 70 and 71 hours late
    src = tmp_path / "in"
    src.mkdir()
    _write(src, "site_requests.parquet", [_request(1, "A", 0.5, 0), _request(2, "A", 0.7, 0), _request(3, "B", 1.2, 0)], REQUEST_SCHEMA)
    _write(src, "site_requests-1.parquet", [_request(2, "A", 0.7, 0), _request(4, "A", 100, 0)], REQUEST_SCHEMA)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    jobs.hourly_distinct(
        table_stream(spark, str(src), "site_requests"), "request_id", "site_name", "requested_at", out, ck,
        snapshot_every=2,
    )
    _write(src, "site_requests-2.parquet", [_request(5, "A", 30.2, 70), _request(1, "A", 0.5, 0), _request(6, "A", 29.5, 71)], REQUEST_SCHEMA)
    jobs.hourly_distinct(
        table_stream(spark, str(src), "site_requests"), "request_id", "site_name", "requested_at", out, ck,
        snapshot_every=2,
    )
    snapshots = {p.name for p in (tmp_path / "out" / "snapshots").iterdir() if p.name.startswith("upto=")}
    assert "upto=1" in snapshots  # later reads start from the newest snapshot
    rows = {(r.site_name, r.window_start.hour, r.window_start.day): r.requests for r in latest_per_key(spark, out, ["site_name", "window_start"], ["requests"]).collect()}
    assert rows == {("A", 0, 1): 2, ("B", 1, 1): 1, ("A", 4, 5): 1, ("A", 6, 2): 1, ("A", 5, 2): 1}


def test_hourly_requests_equal_batch(spark, odd_dir):
    streamed = stream_jobs.streaming_hourly_requests(spark, odd_dir)
    sql = """
    SELECT site_name, date_trunc('hour', requested_at) AS window_start, count(DISTINCT request_id) AS requests
    FROM site_requests GROUP BY 1, 2
    """
    from tests.oracle import duckdb_rows

    assert normalized([tuple(r) for r in streamed.collect()]) == normalized(duckdb_rows(sql, odd_dir))


def test_lookup_stream_stops_on_unknown_site(spark, tmp_path):
    # made-up directory and requests; "Gamma" has no directory entry
    src = tmp_path / "in"
    src.mkdir()
    _write(src, "site_requests.parquet", [_request(1, "Alpha", 0, 0), _request(2, "Gamma", 0, 0)], REQUEST_SCHEMA)
    directory = spark.createDataFrame([("Alpha", "https://alpha.test/")], "site_name string, url string")
    with pytest.raises(PySparkException, match="no entry for site_name = Gamma"):
        jobs.enrich(
            table_stream(spark, str(src), "site_requests"), directory, "site_name", ["url"],
            ["request_id", "site_name"], str(tmp_path / "out"), str(tmp_path / "ck"),
        )


def test_stream_of_a_table_in_many_files(spark, small_dir, tmp_path):
    table = spark.read.parquet(f"{small_dir}/site_requests.parquet")
    table.repartition(30).write.parquet(f"{tmp_path}/site_requests.parquet")
    streamed = stream_jobs.streaming_hourly_requests(spark, str(tmp_path))
    batch = request_jobs.hourly_requests(spark, small_dir)
    assert normalized(streamed.collect()) == normalized(batch.collect())


def test_rows_behind_the_watermark_fail_the_stream(spark, tmp_path):
    # Invented requests: the second file holds one that is a month late.
    stream, folder = f"{tmp_path}/arrivals", str(tmp_path)
    for day in ("2026-05-20", "2026-05-21", "2026-04-01"):
        spark.sql(f"SELECT '{day}' AS id, 'a' AS site, TIMESTAMP '{day} 10:00:00' AS at").write.mode("append").parquet(stream)
        rows = spark.readStream.schema("id string, site string, at timestamp").parquet(stream)
        arguments = rows, "id", "site", "at", f"{folder}/out", f"{folder}/checkpoint"
        if day == "2026-04-01":
            with pytest.raises(RuntimeError, match="later than the watermark"):
                jobs.hourly_distinct(*arguments, late_rows="fail")
        else:
            jobs.hourly_distinct(*arguments)


def test_a_replaced_table_stays_readable_while_it_is_written(spark, scratch_dir):
    path = f"{scratch_dir}/replaced"
    write = replace_table(path)
    write(spark.range(3), 0)
    # A version that was begun but is not listed yet, as after a stop halfway.
    spark.range(1).write.parquet(f"{path}/version=1")
    before = read_replaced(spark, path)
    assert before.count() == 3
    write(spark.range(5), 1)
    write(spark.range(9), 0)
    assert before.count() == 3
    assert read_replaced(spark, path).count() == 5


def test_streams_go_on_with_new_files_and_start_over_on_a_replaced_table(spark, small_dir, tmp_path):
    table, path = spark.read.parquet(f"{small_dir}/site_requests.parquet"), f"{tmp_path}/site_requests.parquet"
    early = table.where("logged_at < '2026-04-01'").repartition(7)
    early.write.parquet(path)
    _same(stream_jobs.streaming_hourly_requests(spark, str(tmp_path)), request_jobs.hourly_requests(spark, str(tmp_path)))
    [checkpoint] = _offsets(spark, "streaming_hourly_requests", tmp_path)
    before = len(list(checkpoint.iterdir()))
    table.where("logged_at >= '2026-04-01'").repartition(5).write.mode("append").parquet(path)
    _same(stream_jobs.streaming_hourly_requests(spark, str(tmp_path)), request_jobs.hourly_requests(spark, small_dir))
    assert len(list(checkpoint.iterdir())) > before
    early.where("site_name < 'M'").write.mode("overwrite").parquet(path)
    _same(stream_jobs.streaming_hourly_requests(spark, str(tmp_path)), request_jobs.hourly_requests(spark, str(tmp_path)))
    assert len(_offsets(spark, "streaming_hourly_requests", tmp_path)) == 2


def test_hourly_requests_start_over_for_rows_behind_the_watermark(spark, tmp_path):
    # Made-up requests: the second file holds one that is 40 days older than the newest.
    path = tmp_path / "site_requests.parquet"
    path.mkdir()
    _write(path, "1.parquet", [_request(1, "A", 960, 0), _request(2, "B", 961, 0)], REQUEST_SCHEMA)
    stream_jobs.streaming_hourly_requests(spark, str(tmp_path))
    _write(path, "2.parquet", [_request(3, "A", 960, 0), _request(4, "A", 0, 961)], REQUEST_SCHEMA)
    for _ in range(2):
        _same(stream_jobs.streaming_hourly_requests(spark, str(tmp_path)), request_jobs.hourly_requests(spark, str(tmp_path)))
    assert len(_offsets(spark, "streaming_hourly_requests", tmp_path)) == 2


def _offsets(spark, job, data_dir):
    """Folders with the batches that each run of a stream over ``data_dir`` has begun."""
    folder = input_folder(spark, job, str(data_dir)).removeprefix("file:")
    return sorted(Path(folder).glob("*/checkpoint/offsets"))


def _add_file(rows, folder: Path, name: str) -> None:
    folder.mkdir(exist_ok=True)
    pq.write_table(rows, folder / f"{name}.parquet")


def test_intake_loads_each_line_once(spark, odd_dir, tmp_path):
    """Also after a stop in the middle of a batch, and when further files arrive."""
    lines = pq.read_table(f"{odd_dir}/specimen_csv.parquet")
    half = lines.num_rows // 2
    _add_file(lines.slice(0, half), tmp_path / "specimen_csv.parquet", "first")
    assert stream_jobs.streaming_specimen_intake(spark, str(tmp_path)).count() == sum(
        n > 1 for n in lines["line_no"].to_pylist()[:half]
    )
    (commit,) = Path(input_folder(spark, "streaming_specimen_intake", str(tmp_path))).glob("*/checkpoint/commits/0")
    # As if the job had been stopped before the batch was done: it is tried again.
    commit.unlink()
    (commit.parent / f".{commit.name}.crc").unlink()
    tables = f"{commit.parents[2]}/tables"
    spark.read.parquet(f"{tables}/accepted/batch=0").limit(3).write.parquet(f"{tables}/accepted/batch=7")
    _add_file(lines.slice(half), tmp_path / "specimen_csv.parquet", "second")
    found = stream_jobs.streaming_specimen_intake(spark, str(tmp_path))
    typed = intake_jobs.specimen_csv_load_typed(spark, odd_dir)
    _same(found.drop("missing"), typed)
    names = [name for name, _ in intake_jobs.SPECIMEN_COLUMNS]
    rows = found.collect()
    assert all(r.missing == [n for n in names if r[n] is None] for r in rows) and any(r.missing for r in rows)
    quarantine = jobs.read_intake(spark, tables, "quarantine").collect()
    text = {(r["file_name"], r["line_no"]): r["line"] for r in lines.to_pylist()}
    assert {(r.file_name, r.line_no): r.line for r in quarantine} == {
        (r.file_name, r.line_no): text[r.file_name, r.line_no] for r in rows if r.missing
    }


def test_one_tree_scores_a_stream_to_which_files_are_added(spark, small_dir, tmp_path):
    specimens = pq.read_table(f"{small_dir}/specimens.parquet")
    _add_file(specimens.slice(0, 1500), tmp_path / "specimens.parquet", "first")
    stream_jobs.streaming_specimen_scoring(spark, str(tmp_path)).count()
    _add_file(specimens.slice(1500), tmp_path / "specimens.parquet", "second")
    streamed = stream_jobs.streaming_specimen_scoring(spark, str(tmp_path))
    _same(streamed, model_jobs.tree_model_batch_scoring(spark, str(tmp_path)))
