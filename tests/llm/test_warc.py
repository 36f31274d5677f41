from __future__ import annotations

import base64
import hashlib

import pytest
import zstandard
from pyspark.errors import AnalysisException

from arrears.llm import queries, warc
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import frame, generate_text

SCHEMA = "page_id bigint, url string, html string"
SMALL_BUNDLING = warc.BundleConfig(frame_bytes=2_000, bundle_bytes=3_000)

# Synthetic pages. One payload mimics a WARC record boundary.
HTML = {n: f"<p>{generate_text(n, 40)}</p>" for n in range(60)}
HTML |= dict.fromkeys(range(100, 130), "<p>hot</p>")
HTML |= {
    -1: None,
    200: "",
    201: "é\r\n\r\nWARC/1.1\r\n\0",
    202: generate_text(0, 50_000),
}
# Add duplicate rows, different payloads under an existing ID, and rows with a null ID.
PAGES = [
    *HTML.items(),
    (0, HTML[0]),
    (110, HTML[110]),
    (1, "<p>newer</p>"),
    (129, HTML[2]),
]
PAGES += [(None, "no id"), (None, "no id"), (None, HTML[3])]


def make_page_url(page_id):
    return f"https://example.org/{page_id}"


def compute_payload_digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_archive_records(spark, archive, predicate="true"):
    return warc.read_records(
        warc.read_index(spark, str(archive)).where(predicate), str(archive)
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    rows = [(n, make_page_url(n), html) for n, html in PAGES]
    folder = tmp_path_factory.mktemp("pages") / "an archive"
    warc.write_archive(frame(spark, rows, SCHEMA), str(folder), bundling=SMALL_BUNDLING)
    return folder


def test_pages_round_trip_and_duplicates_refer_to_highest_page_id(spark, archive):
    sorted_pages = sorted((n, html or "") for n, html in PAGES if n is not None)
    canonical_ids = {html: n for n, html in sorted_pages}
    expected = []
    for n, html in PAGES:
        payload = (html or "").encode()
        canonical_id = canonical_ids.get(html or "")
        kind, body = (
            (("response", None), payload)
            if canonical_id == n
            else (("revisit", canonical_id), None)
        )
        expected.append(
            (
                n,
                make_page_url(n),
                *kind,
                len(payload),
                compute_payload_digest(payload),
                body,
            )
        )
    assert_same_rows(collect_rows(read_archive_records(spark, archive)), expected)


def test_standard_zstd_reader_returns_exactly_the_indexed_records(spark, archive):
    entries = warc.read_index(spark, str(archive)).orderBy("frame", "offset").collect()
    assert len({entry.bundle for entry in entries}) > 3 and entries[-1].frame > 0
    for path in (archive / "bundles").iterdir():
        decompressor = zstandard.ZstdDecompressor()
        stream = decompressor.stream_reader(path.read_bytes(), read_across_frames=True)
        for entry in (entry for entry in entries if entry.bundle == path.name):
            record = stream.read(entry.length)
            assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
            assert f"WARC-Record-ID: {entry.record_id}\r\n".encode() in record
        assert stream.read() == b"" and path.read_bytes().endswith(b"\xb1\xea\x92\x8f")


def test_lookup_reads_only_the_requested_frame(spark, tmp_path):
    pages = frame(spark, [(1, None, "one"), (2, "a b\r\nc", "one")], SCHEMA).coalesce(1)
    bundle_config = warc.BundleConfig(frame_bytes=1)
    warc.write_archive(
        pages, str(tmp_path), revisit_from_bytes=4, bundling=bundle_config
    )
    actual = read_archive_records(spark, tmp_path).select("url", "record_type")
    assert_same_rows(
        collect_rows(actual),
        [("about:blank", "response"), ("a%20b%0D%0Ac", "response")],
    )
    # Corrupt the first frame and simulate an orphan file left by a failed task.
    (bundle,) = (tmp_path / "bundles").iterdir()
    bundle.write_bytes(bytes(20) + bundle.read_bytes()[20:])
    bundle.with_name("lost.warc.zst").write_bytes(b"half a file")
    assert read_archive_records(spark, tmp_path, "frame = 1").first().payload == b"one"


def test_parse_record_detects_corrupted_payload():
    page = {"page_id": 1, "url": None, "payload": b"original", "refers_to": None}
    _, record = warc.format_record(page, "2020-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="damaged"):
        warc.parse_record(record.replace(b"original", b"tampered"))


def test_revisit_refers_to_record_with_matching_payload():
    def make_record(page_id, payload, refers_to=None):
        page = {
            "page_id": page_id,
            "url": None,
            "payload": payload,
            "refers_to": refers_to,
        }
        return warc.format_record(page, "2020-01-01T00:00:00Z")

    (old_record_id, _), (new_record_id, _) = make_record(2, b"old"), make_record(
        2, b"new"
    )
    assert old_record_id != new_record_id
    assert (
        f"WARC-Refers-To: {old_record_id}\r\n".encode()
        in make_record(1, b"old", refers_to=2)[1]
    )


def test_archive_can_be_empty_and_is_never_overwritten(spark, tmp_path):
    warc.write_archive(frame(spark, [], SCHEMA), str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archive(frame(spark, [(1, None, "new")], SCHEMA), str(tmp_path))
    assert read_archive_records(spark, tmp_path).isEmpty()


def test_archived_page_digests_match_source_html(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    pages = queries.read_corpus_table(spark, folder, "pages").collect()
    actual = queries.archived_pages(spark, folder).select("page_id", "payload_digest")
    assert dict(actual.collect()) == {
        p.page_id: compute_payload_digest((p.html or "").encode()) for p in pages
    }
