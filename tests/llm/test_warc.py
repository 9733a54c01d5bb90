"""Test WARC reading and writing with synthetic pages and deliberately corrupted archives."""

import gzip
import hashlib
from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foliospark.llm.warc_reader import (
    build_capture_index,
    get_quarantined_gaps,
    read_warc,
    get_valid_records,
    recover_entries,
)
from foliospark.llm.warc_writer import write_warc
from foliospark.operators.sizing import BROADCAST_BYTES_CONF
from tests.llm.corpus import (
    collect_multiset,
    generate_prose,
    table,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
SIZE_LIMIT = 2**20


def record(number: int, block: bytes | None = None) -> bytes:
    block = generate_prose(number, 30).encode() if block is None else block
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:{number}>\r\n"
        f"WARC-Date: 2020-01-01T00:00:00Z\r\nContent-Length: {len(block)}\r\n"
        f"WARC-Block-Digest:\r\n sha1:{hashlib.sha1(block).hexdigest()}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def member(number: int) -> bytes:
    return gzip.compress(record(number), mtime=0)


def summarize_salvaged_records(data: bytes, limit: int = SIZE_LIMIT) -> list[str]:
    return [
        entry.get("damage") or entry["record_id"][10:-1]
        for entry in recover_entries(data, limit)
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 2**24])
def test_pages_round_trip_with_revisits_resolved(
    spark, configure, tmp_path, broadcast_bytes
):
    configure(BROADCAST_BYTES_CONF, broadcast_bytes)
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    embedded_record = "\0\r\n\r\n" + record(1).decode()
    htmls = [
        at_threshold,
        at_threshold,
        at_threshold,
        below_threshold,
        below_threshold,
        None,
        "",
        embedded_record,
        "long " * 4_000_000,
    ]
    rows = [(i, f"http://example.org/{i}", html) for i, html in enumerate(htmls)]
    rows += [
        rows[0],
        rows[1],
        (None, None, at_threshold),
        (20, "http://example.org/\r\n\r\nx: y", "a"),
    ]
    path = str(tmp_path / "archives")
    write_warc(
        with_conflicting_columns(
            table(spark, rows, PAGE_SCHEMA), "digest payload original"
        ),
        path,
    )

    def expected_index_row(page_id, _, html):
        payload = (html or "").encode()
        response_fields = ("response", None)
        digest = hashlib.sha256(payload).hexdigest()
        return (
            page_id,
            len(payload),
            digest,
            *(("revisit", 0) if page_id in (1, 2) else response_fields),
        )

    entries = read_warc(spark, path)
    assert collect_multiset(build_capture_index(entries)) == Counter(
        expected_index_row(*row) for row in rows
    )
    assert collect_multiset(
        get_valid_records(entries).filter("page_id = 2"), "payload", "url"
    ) == {(b"", rows[2][1]): 1}
    assert get_quarantined_gaps(entries).isEmpty()
    decompressed = [
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/*.warc.gz")
    ]
    assert sum(content.count(b"WARC/1.1\r\n") for content in decompressed) == len(rows)


def test_corrupt_response_is_quarantined_and_leaves_revisit_unresolved(spark, tmp_path):
    pages = table(
        spark, [(1, "a", "x" * 100), (2, "b", "x" * 100), (3, "c", "y")], PAGE_SCHEMA
    )
    write_warc(pages.coalesce(1), str(tmp_path / "sound"))
    (archive,) = tmp_path.glob("sound/*.warc.gz")
    (response,) = [
        entry
        for entry in recover_entries(archive.read_bytes(), SIZE_LIMIT)
        if entry["page_id"] == 1
    ]
    corrupted = bytearray(archive.read_bytes())
    corrupted[response["offset"] + 40] ^= 0xFF
    (tmp_path / "damaged.warc.gz").write_bytes(corrupted)
    entries = read_warc(spark, str(tmp_path / "damaged.warc.gz"))
    (gap,) = get_quarantined_gaps(entries).collect()
    assert (gap.offset, gap.length) == (response["offset"], response["length"])
    assert collect_multiset(
        build_capture_index(entries), "page_id", "payload_bytes"
    ) == {(2, None): 1, (3, 1): 1}


def test_empty_input_writes_no_records(spark, tmp_path):
    write_warc(table(spark, [], PAGE_SCHEMA), str(tmp_path / "archives"))
    assert (
        build_capture_index(read_warc(spark, str(tmp_path / "archives"))).count() == 0
    )


DAMAGED_RECORDS = {
    "no version line": b"noise WARC/1.0 noise",
    "malformed header": record(2).replace(b"WARC-Date:", b"WARC Date"),
    "missing required field": record(2).replace(b"WARC-Date", b"WARC-Data"),
    "malformed content length": record(2).replace(b"Length: ", b"Length: -"),
    "truncated block": record(2).replace(b"Length: ", b"Length: 99"),
    "no record terminator": record(2)[:-30],
    "block digest mismatch": record(2)[:-9] + b"other\r\n\r\n",
    "corrupt gzip member": member(2)[:-8] + bytes(8),
    "oversized gzip member": gzip.compress(record(2, bytes(SIZE_LIMIT))),
}


@pytest.mark.parametrize("reason", DAMAGED_RECORDS)
@pytest.mark.parametrize("intact", [record, member])
def test_validation_failure_skips_only_the_invalid_record(intact, reason):
    data = intact(1) + DAMAGED_RECORDS[reason] + intact(3)
    assert summarize_salvaged_records(data) == ["1", reason, "3"]
    gap = list(recover_entries(data, SIZE_LIMIT))[1]
    assert (gap["offset"], gap["length"]) == (
        len(intact(1)),
        len(DAMAGED_RECORDS[reason]),
    )


def test_handles_truncated_records_and_corruption_in_single_member_gzip():
    assert summarize_salvaged_records(member(1) + member(2)[:-20]) == [
        "1",
        "truncated gzip member",
    ]
    assert summarize_salvaged_records(record(1) + record(2)[:30]) == [
        "1",
        "unterminated header",
    ]
    assert summarize_salvaged_records(record(1)[:60] + record(2)) == [
        "malformed header",
        "2",
    ]
    assert summarize_salvaged_records(gzip.compress(record(1) + b"?" + record(2))) == [
        "1",
        "no version line",
        "2",
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(st.integers(0, 1_500), st.binary(max_size=400))
def test_recovers_all_intact_members_and_accounts_for_every_byte(offset, noise):
    members = [member(number) for number in range(8)]
    data = b"".join(members)
    data = data[:offset] + noise + data[offset + len(noise) :]
    boundaries = [0, *accumulate(map(len, members))]
    intact_ids = {
        str(n)
        for n in range(8)
        if boundaries[n + 1] <= offset or boundaries[n] >= offset + len(noise)
    }
    assert intact_ids <= set(summarize_salvaged_records(data))
    entries = list(recover_entries(data, SIZE_LIMIT))
    end_offsets = [entry["offset"] + entry["length"] for entry in entries]
    assert [entry["offset"] for entry in entries] + [len(data)] == [0, *end_offsets]
