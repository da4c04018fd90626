import base64
import hashlib
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from probewatch.llm.warc import WebArchive
from tests.llm.corpus import to_row_multiset, add_conflicting_columns

SCHEMA = "page_id bigint, url string, html string"

# Synthetic pages, including content that mimics WARC headers and delimiters.
PAGES = [
    (5, "https://a.example/", "<p>é😀</p>"),
    (2, "https://b.example/", "<p>é😀</p>"),
    (2, "https://b.example/", "<p>é😀</p>"),
    (None, "https://c.example/", "<p>é😀</p>"),
    (7, None, None),
    (8, "", ""),
    (
        9,
        "https://d.example/ x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nPage-ID: 1\r\n\r\n",
    ),
    (-1, "https://e.example/", "long " * 300_000),
]


@pytest.fixture
def archive(spark, tmp_path):
    return WebArchive(spark, str(tmp_path / "archive"))


def parse_warc_records(data: bytes):
    while data:
        header, data = data.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert version == "WARC/1.1" and data[length : length + 4] == b"\r\n\r\n"
        yield fields, data[:length].split(b"\r\n\r\n", 1)[1]
        data = data[length + 4 :]


def test_pages_round_trip_with_deduplicated_payloads(spark, archive):
    archive.add_pages(
        add_conflicting_columns(
            spark.createDataFrame(PAGES, SCHEMA), "payload", "address"
        )
    )
    refers_to = [2, None, 2, 2, None, 7, None, None]
    expected = Counter(
        (
            page_id,
            "response" if original_id is None else "revisit",
            original_id,
            (html or "").encode(),
        )
        for (page_id, _, html), original_id in zip(PAGES, refers_to)
    )
    assert (
        to_row_multiset(
            archive.pages(), "page_id", "record_type", "refers_to", "payload"
        )
        == expected
    )
    assert archive.store.read("payloads").count() == 4


def test_exported_files_are_valid_warc(spark, archive, tmp_path):
    archive.add_pages(spark.createDataFrame(PAGES, SCHEMA), min_revisit_bytes=1)
    archive.export(str(tmp_path / "warc"))
    files = (tmp_path / "warc").glob("part-*")
    records = [
        record for file in files for record in parse_warc_records(file.read_bytes())
    ]
    bodies_by_id = {fields["WARC-Record-ID"]: body for fields, body in records}
    assert len(bodies_by_id) == len(PAGES)
    assert Counter(fields["WARC-Type"] for fields, _ in records) == {
        "response": 5,
        "revisit": 3,
    }
    for fields, body in records:
        payload = (
            bodies_by_id[fields["WARC-Refers-To"]]
            if fields["WARC-Type"] == "revisit"
            else body
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert fields["WARC-Payload-Digest"] == f"sha1:{digest}"


def test_external_records_round_trip_byte_for_byte_across_appends(spark, archive):
    header = b"WARC/1.0\r\nwarc-type:  resource\r\nX-Odd: \xff\r\n\r\n"
    payload = bytes(range(256))
    records_df = spark.createDataFrame(
        [(header, payload), (None, None)], "head binary, payload binary"
    )
    archive.add_records(records_df)
    archive.add_records(records_df)
    expected = {(header + payload + b"\r\n\r\n",): 2, (b"\r\n\r\n",): 2}
    assert to_row_multiset(archive.records(), "record") == expected
    assert archive.store.read("payloads").count() == 2


def test_corrupted_payload_raises_on_read(spark, archive):
    archive.add_pages(spark.createDataFrame(PAGES[:1], SCHEMA))
    with archive.store.commit() as commit:
        commit.replace(
            "payloads", commit.read("payloads").withColumn("payload", lit(b"other"))
        )
    with pytest.raises(PySparkException, match="damaged payload"):
        archive.pages().collect()


def test_empty_input_returns_no_pages(spark, archive):
    archive.add_pages(spark.createDataFrame([], SCHEMA))
    assert archive.pages().collect() == []
