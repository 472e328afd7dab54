"""Tests for WARC parsing and revisit resolution. All records, including the corrupt ones, are synthetic."""

import gzip
import random
from itertools import product
from urllib.parse import urljoin

from pyspark.sql.functions import col, lit

from fleetgauge.llm.revisits import canonical_url, resolve_revisits
from fleetgauge.llm.warc import parse_warc, read_warc
from tests.support import timestamp_at, collect_sorted_rows

URL = "http://example.com/"
MONDAY = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"
TUESDAY = "Last-Modified: Tue, 02 Jan 2024 00:00:00 GMT"


def record(record_id, record_type, url, offset_seconds, block, *more):
    date = (
        "someday"
        if offset_seconds is None
        else timestamp_at(offset_seconds).isoformat().replace("+00:00", "Z")
    )
    fields = [
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {date}",
        *more,
    ]
    return (
        "\r\n".join(
            ["WARC/1.1", *fields, f"content-length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def make_http_message(status, headers, payload=b""):
    return (
        "\r\n".join([f"HTTP/1.1 {status} Status", *headers, "", ""]).encode() + payload
    )


def make_response_record(record_id, url, offset_seconds, *headers, status=200, more=()):
    return record(
        record_id,
        "response",
        url,
        offset_seconds,
        make_http_message(status, headers, record_id.encode()),
        *more,
    )


def make_revisit_record(record_id, url, offset_seconds, *headers):
    profile = (
        "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
    )
    return record(
        record_id,
        "revisit",
        url,
        offset_seconds,
        make_http_message(304, headers),
        profile,
    )


def parse_warc_contents(table, contents):
    return parse_warc(
        table(
            [(str(n), content) for n, content in enumerate(contents)],
            "path string, content binary",
        )
    )


def test_plain_and_gzipped_files_round_trip(spark, tmp_path):
    payloads = [
        b"",
        bytes(range(256)) * 20_000,
        b"\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ]
    blocks = [
        make_http_message(200, ["A: 1", "Folded: x", "\ty", "A: 2"], payload)
        for payload in payloads
    ]
    records = [
        record(str(n), "response", f"<{URL}>", n + 0.5, block)
        for n, block in enumerate(blocks)
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    actual = collect_sorted_rows(
        read_warc(spark, str(tmp_path)),
        "position",
        "url",
        "captured_at",
        "status",
        "payload",
        "headers",
    )
    headers = [
        {"name": name, "value": value}
        for name, value in [("A", "1"), ("Folded", "x y"), ("A", "2")]
    ]
    assert actual == [
        (n, URL, timestamp_at(n + 0.5), 200, payload, headers)
        for n, payload in enumerate(payloads)
        for _ in "ab"
    ]


def test_reports_corrupt_records_and_continues_parsing(table):
    valid_record = make_response_record("good", URL, 0)
    bad_length_record = valid_record.replace(b"content-length: ", b"content-length: -")
    contents = [
        b"junk\nmore junk\n" + valid_record + bad_length_record + valid_record,
        valid_record[:-8],
        gzip.compress(valid_record)[:40],
        None,
        b"",
    ]
    errors = collect_sorted_rows(
        parse_warc_contents(
            table, [*contents, make_response_record("undated", URL, None)]
        ),
        "path",
        "position",
        "error",
    )
    expected = [
        "not a record",
        None,
        "bad length",
        None,
        "cut off",
        "bad compression",
        "bad date",
    ]
    assert [error for *_, error in errors] == expected


def test_canonicalizes_url_variants(table):
    cases = {
        "HTTP://User@Example.COM:80#top": URL,
        " https://example.com:443/A?b=2&utm_source=x&&a=1#c?d ": "https://example.com/A?a=1&b=2",
        "http://example.com:443/?gclid=1": "http://example.com:443/",
        "http://[::1]:8080/a/": "http://[::1]:8080/a/",
        "http://example.com/%7e%41%2fb%c3%a9?z=%2d&%61=%3d": f"{URL}~A%2Fb%C3%A9?a=%3D&z=-",
        "http://example.com/100%/%zz/%2541%": f"{URL}100%/%zz/%2541%",
        "http://example.com/a/%2E%2e/.b?next=/../": f"{URL}.b?next=/../",
        "http://example.com?%20": f"{URL}?%20",
        "dns:example.com": None,
        "": None,
        None: None,
    }
    urls_df = table([(url,) for url in cases], "url string")
    assert dict(urls_df.select("url", canonical_url(col("url"))).collect()) == cases


def test_dot_segment_removal_matches_urljoin(table):
    paths = [
        "/".join(segments)
        for size in range(5)
        for segments in product(["a", "...", ".", ".."], repeat=size)
    ]
    urls_df = table([(URL + path,) for path in paths], "url string")
    actual = dict(urls_df.select("url", canonical_url(col("url"))).collect())
    assert actual == {URL + path: urljoin(URL, path) for path in paths}


def test_cache_validators_determine_outcome(table):
    cases = [
        (['ETag: "1"'], ['etag: "1"'], "resolved"),
        (['ETag: "1"'], ['ETag: W/"1"'], "resolved"),
        (['ETag: W/"1"'], ['ETag: W/"1"'], "resolved"),
        (['ETag: W/"1"'], ['ETag: "1"'], "validator_mismatch"),
        (['ETag: "1"', MONDAY], ['ETag: "2"', MONDAY], "validator_mismatch"),
        (['ETag: "1"', MONDAY], [MONDAY.replace("01 Jan", "1 Jan")], "resolved"),
        ([MONDAY], [TUESDAY], "validator_mismatch"),
        ([f"{MONDAY}; length=1"], ["Last-Modified: never"], "validator_mismatch"),
        ([MONDAY], ['ETag: "1"'], "unvalidated"),
        ([], [], "unvalidated"),
    ]
    archives = [
        make_response_record("old", f"{URL}{n}", 0, *original_headers)
        for n, (original_headers, _, _) in enumerate(cases)
    ]
    archives += [
        make_revisit_record(n, f"{URL}{n}", 1, *revisit_headers)
        for n, (_, revisit_headers, _) in enumerate(cases)
    ]
    actual = collect_sorted_rows(
        resolve_revisits(parse_warc_contents(table, archives)),
        "record_id",
        "outcome",
        "payload",
    )
    assert actual == [
        (str(n), case[2], b"old" if case[2] == "resolved" else None)
        for n, case in enumerate(cases)
    ]


def test_only_permitted_headers_are_merged(table):
    original_headers = [
        'ETag: "1"',
        "Content-Length: 3",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "X-Hop: old",
        "Server: old",
    ]
    revisit_headers = [
        'ETag: "1"',
        "content-length: 0",
        "set-cookie: c",
        "Connection: close, X-Hop",
        "X-Hop: new",
        "Age: 5",
    ]
    records_df = parse_warc_contents(
        table,
        [
            make_response_record("old", URL, 0, *original_headers),
            make_revisit_record("new", URL, 1, *revisit_headers),
        ],
    )
    merged_headers = [
        f"{name}: {value}"
        for name, value in resolve_revisits(records_df).first().headers
    ]
    assert merged_headers == [
        "Content-Length: 3",
        "X-Hop: old",
        "Server: old",
        'ETag: "1"',
        "set-cookie: c",
        "Age: 5",
    ]


def test_revisit_resolves_to_latest_preceding_full_response(table):
    rng = random.Random(9)

    def make_captures(prefix):
        offsets = [
            rng.randrange(-20, 20) * 1800 + rng.choice([-0.5, 0, 0, 1])
            for _ in range(150)
        ]
        return [
            (f"{prefix}{n}", f"{URL}{rng.choice([0, n % 30])}", offset)
            for n, offset in enumerate(offsets)
        ]

    responses = make_captures("full") * 2
    revisits = make_captures("asked") * 2
    archives = [make_response_record(*capture, MONDAY) for capture in responses]
    archives += [
        make_response_record(*capture, status=404)
        for capture in make_captures("missing")
    ]
    archives += [
        make_response_record(*capture, more=["WARC-Truncated: length"])
        for capture in make_captures("truncated")
    ]
    archives += [
        make_revisit_record(record_id, f"{url.upper()}#again", revisit_time, MONDAY)
        for record_id, url, revisit_time in revisits
    ]
    archives += [
        make_revisit_record("no date", f"{URL}0", None),
        make_revisit_record("no url", "", 0),
        make_response_record("no url", "", -1),
    ]
    records_df = parse_warc_contents(table, archives).withColumns(
        dict.fromkeys(["version", "outcome", "hour"], lit("extra"))
    )
    expected = [
        ("no date", "no_original", None, None),
        ("no url", "no_original", None, None),
    ]
    for record_id, url, revisit_time in revisits:
        _, original_id = max(
            (
                (time, response_id)
                for response_id, response_url, time in responses
                if response_url == url and time < revisit_time
            ),
            default=(0, None),
        )
        expected.append(
            (
                record_id,
                "resolved" if original_id else "no_original",
                original_id,
                original_id and original_id.encode(),
            )
        )
    assert collect_sorted_rows(
        resolve_revisits(records_df), "record_id", "outcome", "original_id", "payload"
    ) == sorted(expected)


def test_empty_input_returns_no_rows(table):
    assert resolve_revisits(parse_warc_contents(table, [])).collect() == []
