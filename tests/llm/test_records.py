"""Preference examples and archive parsing on records made up for the test."""

from __future__ import annotations

import io

import pytest
from pyspark.sql import functions as F

from roadrisk.llm import archives, preferences
from roadrisk.session import run_dir

ASK, GOOD, BAD = ("user", "Why?"), ("assistant", "Because."), ("assistant", "No.")


def test_preferences(spark):
    rows = [(1, [ASK, GOOD], [ASK, BAD], "x"), (2, [ASK, GOOD], [ASK, GOOD], "x"),
            (3, None, [BAD], "x"), (4, [ASK, GOOD, ASK, GOOD], [ASK, GOOD, ASK, BAD], "x")]
    pairs = spark.createDataFrame(rows, f"id int, chosen {preferences.TURNS}, "
                                        f"rejected {preferences.TURNS}, prompt string")
    got = {r.id: r for r in preferences.format_preferences(pairs).collect()}
    assert [got[i].prompt_turns for i in (1, 2, 3, 4)] == [1, 2, 0, 3]
    assert [got[i].usable for i in (1, 2, 3, 4)] == [True, False, False, True]
    assert got[1].prompt == "<|user|>\nWhy?<|end|>\n"
    chosen = got[1].chosen
    assert [chosen.text[s.start:s.end] for s in chosen.spans] == ["Because.<|end|>\n"]


def arc(version: int, records: list[tuple[str, bytes]]) -> bytes:
    names = "URL IP-address Archive-date Content-type " + (
        "" if version == 1 else "Result-code Checksum Location Offset Filename ") + "Archive-length"
    extra = "" if version == 1 else " 200 - - 0 f.arc"
    first = f"{version} 0 Test\n{names}\n".encode()
    return b"".join(f"{url} 192.0.2.1 20200102 text/html{extra} {len(block)}\n".encode() + block + b"\n"
                    for url, block in [("filedesc://f.arc", first), *records])


@pytest.mark.parametrize("version", [1, 2])
def test_arc_to_warc(spark, version):
    http = b"HTTP/1.1 200 OK\r\n\r\n"
    tricky = b"line\nWARC/1.0\r\n\r\n\r\n\xff\x00"
    data = arc(version, [("http://a/x y", http + tricky), ("http://b/", http + tricky),
                         ("http://c/", http), ("dns:a", b"record")])
    parsed = list(archives.parse_arc(io.BufferedReader(io.BytesIO(data))))
    assert [r["url"] for r in parsed[1:]] == ["http://a/x y", "http://b/", "http://c/", "dns:a"]
    assert parsed[1]["payload"] == tricky

    rows = [tuple(bytearray(v) if isinstance(v, bytes) else v
                  for v in ({**r, "file": "f"}[f.split()[0]] for f in archives.ARC_FIELDS.split(", ")))
            for r in parsed]
    out = run_dir(spark, "test-warc")
    archives.convert_to_warc(spark.createDataFrame(rows, archives.ARC_FIELDS), out, F.col("url"))
    got = {r.url: r for r in archives.resolved(archives.read_warc(spark, out)).collect()}
    assert {u: r.record_type for u, r in got.items()} == {
        None: "warcinfo", "http://a/x y": "revisit", "http://b/": "response",
        "http://c/": "response", "dns:a": "resource"}
    assert got["http://a/x y"].refers_to == got["http://b/"].record_id
    assert got["http://a/x y"].payload_bytes == got["http://b/"].payload_bytes == len(tricky)
    assert got["http://b/"].date == "2020-01-02T00:00:00Z"


def test_cut_off_archive():
    data = arc(1, [("http://a/", b"12345")])
    with pytest.raises(ValueError, match="cut off"):
        list(archives.parse_arc(io.BufferedReader(io.BytesIO(data[:-3]))))
