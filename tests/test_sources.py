"""Tests for file formats, exports, messages and the holiday calendar."""

import gzip
import json
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from tests.awkward_rows import EDGE_CASE_ROWS
from tests.building import INFINITY, make_dataframe, line, message, write_table
from tests.comparing import assert_rows_equal, normalize_rows, records
from tillroll.plans import intake
from tillroll.plans.live import sink_aggregate_by_id
from tillroll.queries.lines import event_publish_job
from tillroll.sources.exports import read_export_lines
from tillroll.sources.files import Location
from tillroll.sources.formats import FORMATS, InvoiceLineSource, export_csv, overwrite
from tillroll.sources.holidays import uk_bank_holidays
from tillroll.sources.messages import decode_messages, from_kafka_records
from tillroll.sources.schemas import SOURCE_COLUMN_NAMES
from tillroll.sources.tables import read_stream_with_schema
from tillroll.streaming.job import StreamingJob
from tillroll.streaming.metrics import CUSTOMER_ACTIVITY
from tillroll.workspace import create_local_dataframe


@pytest.mark.parametrize("file_format", FORMATS)
def test_values_round_trip_in_every_format(spark, tmp_path, file_format):
    edge_case_strings = ["ends in \\", "a\r\nb", "#1", '""', "null"]
    lines = [
        *EDGE_CASE_ROWS["invoice_lines"],
        *(line(invoice_no=s, country=s) for s in edge_case_strings),
    ]
    expected = [tuple(row.values()) for row in lines]
    path = str(tmp_path / "lines")
    assert_rows_equal(
        overwrite(make_dataframe(spark, "invoice_lines", lines), path, file_format),
        expected,
    )
    assert_rows_equal(
        InvoiceLineSource(path, file_format, multi_line=True).read(spark), expected
    )


def test_conversion_is_lossless_and_gzips_text_formats(spark, tmp_path):
    lines = [*EDGE_CASE_ROWS["invoice_lines"], line(description="a\r\nb")] * 20
    df = make_dataframe(spark, "invoice_lines", lines).coalesce(1)
    expected = [tuple(row.values()) for row in lines]
    for file_format, converted_df in intake.convert_lines(
        df, f"{tmp_path}/small"
    ).tables.items():
        assert_rows_equal(converted_df, expected)
        source = InvoiceLineSource(
            f"{tmp_path}/small/{file_format}", file_format, multi_line=True
        )
        assert_rows_equal(source.read(spark), expected)

    intake.convert_lines(df, f"{tmp_path}/plain", compress_text=False)
    for file_format in ("csv", "json"):
        (gzip_file,) = tmp_path.glob(f"small/{file_format}/part-*")
        (plain_file,) = tmp_path.glob(f"plain/{file_format}/part-*")
        assert gzip.decompress(gzip_file.read_bytes()) == plain_file.read_bytes()
        assert gzip_file.stat().st_size < plain_file.stat().st_size / 3


def test_malformed_csv_record_raises_even_if_filtered_out(spark, tmp_path):
    path = str(tmp_path / "lines")
    overwrite(
        make_dataframe(
            spark, "invoice_lines", [line(description="two\nlines"), line()]
        ),
        path,
        "csv",
    )
    with pytest.raises(SparkRuntimeException, match="Malformed CSV record"):
        InvoiceLineSource(path, "csv").read(spark).filter(
            "customer_id IS NOT NULL"
        ).count()
    assert InvoiceLineSource(path, "csv", lenient=True).read(spark).count() == 3


def test_invalid_csv_number_nulls_only_that_field(spark, tmp_path):
    # Deliberately corrupted for the test: the quantity is not numeric.
    (tmp_path / "lines.csv").write_text("a,b,c,d,e,f,g,h\n1001,A,MUG,two,,2,C1,UK\n")
    actual = records(InvoiceLineSource(str(tmp_path), "csv").read(spark))
    assert actual == [line(quantity=None, invoice_date=None)]


def test_unsupported_format_raises_before_writing(spark, tmp_path):
    with pytest.raises(ValueError, match="xlsx"):
        InvoiceLineSource("lines.xlsx", "xlsx")
    with pytest.raises(ValueError, match="xlsx"):
        intake.convert_lines(
            make_dataframe(spark, "invoice_lines", []), str(tmp_path), ["csv", "xlsx"]
        )
    assert not any(tmp_path.iterdir())


def test_read_maps_source_column_names_and_casts_numeric_types(spark, tmp_path):
    source_record = {SOURCE_COLUMN_NAMES[name]: value for name, value in line().items()}
    (tmp_path / "lines.json").write_text(json.dumps(source_record))
    spark.read.json(f"{tmp_path}/lines.json").write.parquet(f"{tmp_path}/lines.parquet")
    for file_format in ("json", "parquet"):
        source = InvoiceLineSource(
            f"{tmp_path}/lines.{file_format}", file_format, till_names=True
        )
        assert records(source.read(spark)) == [line()]


def test_missing_schema_column_raises(spark, tmp_path):
    make_dataframe(spark, "invoice_lines", [line()]).drop("country").write.parquet(
        f"{tmp_path}/lines"
    )
    with pytest.raises(ValueError, match="lack the columns country"):
        InvoiceLineSource(f"{tmp_path}/lines").read(spark)


def test_csv_export_writes_header_and_does_not_overwrite(spark, tmp_path):
    df = spark.range(1, 3, 1, 1).selectExpr("id", "array(id) AS codes")
    export_csv(df, f"{tmp_path}/export")
    (part_file,) = tmp_path.glob("export/part-*")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export_csv(df, f"{tmp_path}/export")
    assert part_file.read_text() == "id,codes\n1,[1]\n2,[2]\n"


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    raw_lines = [b"caf\xe9 %d" % i if i % 7 else b"" for i in range(300)]
    (tmp_path / "branch.csv").write_bytes(b"\r\n".join(raw_lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "400")
    lines_df = read_export_lines(session, str(tmp_path))
    assert_rows_equal(
        lines_df.select("line_no", "raw_line"), enumerate(raw_lines, start=1)
    )


def test_rejected_export_lines_are_stored_with_raw_text(spark, tmp_path):
    # Deliberately corrupted for the test: the last line has a currency sign in its price.
    raw_lines = [
        "header",
        "1,007,Café,2,1/2/2024 9:05,1.5,17850.0,UK",
        "2,A,Cup,2,,£1.5,7,UK",
    ]
    export_rows = [
        {"file_name": "a.csv", "line_no": line_no, "raw_line": text.encode("latin-1")}
        for line_no, text in enumerate(raw_lines, start=1)
    ]
    result = intake.ingest_exports(
        make_dataframe(spark, "invoice_exports", export_rows), str(tmp_path)
    )
    expected_row = (
        "a.csv",
        2,
        "1",
        "007",
        "Café",
        2,
        datetime(2024, 1, 2, 9, 5),
        1.5,
        "17850",
        "UK",
    )
    assert_rows_equal(result.tables[intake.LOADED_TABLE], [expected_row])
    assert_rows_equal(
        result.tables[intake.REJECTED_TABLE], [("a.csv", 3, raw_lines[2])]
    )
    assert result.report == {"loaded": 1, "rejected": 1}


def test_invalid_value_nulls_one_field_and_malformed_payload_nulls_all(spark):
    # Synthetic payloads, deliberately corrupted.
    fields_by_payload = {
        '{"Quantity": "three", "Country": "UK"}': (None, "UK"),
        '{"quantity": 3, "Country": 44}': (None, "44"),
        '{"Quantity": 3, "Country": "UK"': (None, None),
        '{"Quantity": 3}{"Country": "UK"}': (None, None),
        '{"Quantity": 3},"x":1': (None, None),
        '{"Quantity": 3},"whole":true} junk': (None, None),
        '{"Quantity": 3}] junk': (None, None),
        '{"Quantity": 3, "UnitPrice": NaN} ': (3, None),
    }
    events_df = decode_messages(
        make_dataframe(spark, "topic_messages", map(message, fields_by_payload))
    )
    expected = [(payload, *fields) for payload, fields in fields_by_payload.items()]
    assert_rows_equal(events_df.select("payload", "quantity", "country"), expected)


def test_malformed_payload_ending_in_single_closing_brace_decodes_to_null(spark):
    # Synthetic payloads, deliberately corrupted.
    payloads = [
        'null,"event":{"Country": "UK"}',
        '{"Country": "UK", "a": {"b": 1}',
        '{"Country": "UK", "a": "b}',
        '{"Description": "a\\x,"Country": "UK"}',
        '{"Country": "UK", "UnitPrice": -INF}',
        '{"Country": "UK", "UnitPrice": +Infinity}',
    ]
    events_df = decode_messages(
        make_dataframe(spark, "topic_messages", map(message, payloads))
    )
    assert_rows_equal(
        events_df.select("payload", "country"),
        [(payload, None) for payload in payloads],
    )


def test_kafka_records_are_converted_to_messages(spark):
    schema = "key binary, value binary, partition int, offset long"
    record_df = create_local_dataframe(spark, [(b"1001", "é".encode(), 3, 70)], schema)
    kafka_df = record_df.selectExpr("*", "timestamp_seconds(60) AS timestamp")
    assert_rows_equal(
        from_kafka_records(kafka_df), [(70, 3, "1001", "é", datetime(1970, 1, 1, 0, 1))]
    )


def test_purchases_round_trip_through_publish_and_decode(spark, tmp_path):
    purchases = [
        line(stock_code=" 007 ", description='say "hi" \\ 商品😀\n', quantity=20000),
        *[line(invoice_no=None, country=None, unit_price=0.1 + 0.2)] * 2,
    ]
    invalid_lines = [
        line(customer_id=None),
        line(unit_price=INFINITY),
        line(invoice_date="soon"),
    ]
    write_table(tmp_path, "invoice_lines", purchases + invalid_lines)
    expected = [
        (
            row["invoice_no"],
            *(row | {"invoice_date": "2024-01-01T09:30:00"}).values(),
            row["quantity"] * row["unit_price"],
        )
        for row in purchases
    ]
    assert_rows_equal(event_publish_job(spark, str(tmp_path)).drop("payload"), expected)


@pytest.fixture
def unordered_lines(spark):
    timestamps = [
        f"1/{day}/2024 {hour}:00" for hour in (15, 9, 12) for day in (10, 2, 21)
    ]
    return make_dataframe(
        spark, "invoice_lines", [line(invoice_date=ts) for ts in timestamps]
    )


@pytest.mark.usefixtures("many_partitions")
def test_message_files_are_written_in_invoice_time_order(
    spark, tmp_path, unordered_lines
):
    assert intake.publish_lines(unordered_lines, str(tmp_path), 3).report == {"sent": 9}
    files = sorted(tmp_path.glob("*/part-*"), key=lambda file: file.stat().st_mtime)
    published_times = [
        time
        for file in files
        for time in pq.read_table(file)["received_at"].to_pylist()
    ]
    assert len(files) > 2
    assert published_times == sorted(published_times)

    job = StreamingJob(spark, str(tmp_path / "live"), trigger=None)
    stream_df = read_stream_with_schema(
        spark, str(tmp_path / intake.MESSAGES_TABLE), "topic_messages", 1
    )
    table = sink_aggregate_by_id(job, CUSTOMER_ACTIVITY, decode_messages(stream_df))
    job.run()
    assert table.read().count() == 9


def read_published_times(folder):
    files = sorted(folder.glob("*/part-*"), key=lambda file: file.stat().st_mtime)
    return [pq.read_table(file)["received_at"].to_pylist() for file in files]


def test_spark_job_count_does_not_grow_with_message_file_count(
    spark, tmp_path, unordered_lines
):
    def count_jobs(messages_per_file):
        sc = spark.sparkContext
        folder = str(tmp_path / str(messages_per_file))
        sc.setLocalProperty("spark.jobGroup.id", folder)
        try:
            intake.publish_lines(unordered_lines, folder, messages_per_file)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(folder))

    assert 0 < count_jobs(1) <= count_jobs(100)
    times_per_file = [times for times in read_published_times(tmp_path / "1") if times]
    assert [len(times) for times in times_per_file] == [1] * 9
    assert times_per_file == sorted(times_per_file)
    assert not any(entry.is_dir() for entry in tmp_path.glob("*/*/*"))


@pytest.mark.usefixtures("many_partitions")
def test_publish_order_is_preserved_when_mtime_cannot_be_set(
    spark, tmp_path, unordered_lines, monkeypatch
):
    monkeypatch.setattr(Location, "try_dating", lambda *_: False)
    assert intake.publish_lines(unordered_lines, str(tmp_path), 2).report == {"sent": 9}
    published_times = sum(read_published_times(tmp_path), [])
    assert len(published_times) == 9
    assert published_times == sorted(published_times)


@pytest.mark.usefixtures("many_partitions")
def test_each_batch_is_one_sorted_partition_or_within_min_watermark_delay(spark):
    times = [
        "9:50",
        "8:00",
        *(f"10:0{minute}" for minute in (9, 0, 5, 7)),
        "23:00",
        "10:10",
    ]
    lines_df = make_dataframe(
        spark,
        "invoice_lines",
        [line(invoice_date=f"1/2/2024 {time}") for time in times],
    )
    batches = []

    def record_batch(messages_df):
        batch_times = [f"{row['received_at']:%H:%M}" for row in records(messages_df)]
        batches.append(
            batch_times if messages_df.rdd.getNumPartitions() == 1 else set(batch_times)
        )

    assert intake.send_lines(lines_df, record_batch, delivery_size=4).report == {
        "sent": 8
    }
    assert [batches[0], set(batches[1]), *batches[2:]] == [
        ["08:00", "09:50"],
        {"10:00", "10:05", "10:07", "10:09"},
        ["10:10", "23:00"],
    ]


def test_weekend_holiday_is_observed_on_next_available_weekday(spark):
    holidays = dict(normalize_rows(uk_bank_holidays(spark, range(2022, 2023))))
    assert len(holidays) == 10
    assert holidays[date(2022, 4, 15)] == "Good Friday"
    assert holidays[date(2022, 12, 26)] == "Boxing Day"
    assert holidays[date(2022, 12, 27)] == "Christmas Day (substitute day)"
