"""Tests for CSV parsing on Spark. All data is synthetic, and much is deliberately malformed."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from matricula.sources import drop_folder
from matricula.sources.csv_records import split_into_spans
from tests.brute_force import parse_csv

CODECS = ("utf-8", "utf-8-sig", "cp1251")
EDGE_CASE_CHARS = 'aя ,,;\t|""\r\n\n\\\0'


def make_archive_df(spark, contents):
    rows = [
        (file_id, f"{file_id}.csv", content) for file_id, content in enumerate(contents)
    ]
    return spark.createDataFrame(
        rows, "file_id bigint, file_name string, content binary"
    )


def write_and_read_drops(spark, folder, contents):
    for file_id, content in enumerate(contents):
        (folder / f"{file_id}.csv").write_bytes(content)
    return drop_folder.read_drops(spark, str(folder), "bak")


def collect_parse_results(chunks_df):
    """Return (encoding, delimiter, rows) or the error message for each file, in file order."""
    chunks_by_file = defaultdict(list)
    for chunk in sorted(
        chunks_df.toArrow().to_pylist(), key=lambda chunk: chunk["chunk_no"]
    ):
        chunks_by_file[int(chunk["file_name"].removesuffix(".csv"))].append(chunk)
    results = []
    for _, file_chunks in sorted(chunks_by_file.items()):
        assert [chunk["chunk_no"] for chunk in file_chunks] == list(
            range(len(file_chunks))
        )
        first_chunk, records = file_chunks[0], [
            record for chunk in file_chunks for record in chunk["records"]
        ]
        if first_chunk["problem"]:
            assert not records and len(file_chunks) == 1
            results.append(first_chunk["problem"])
            continue
        rows = [record["cells"] for record in records]
        assert [record["record_no"] for record in records] == list(
            range(1, len(rows) + 1)
        )
        assert first_chunk["filled_records"] == sum(map(any, rows))
        assert all(chunk["header"] == first_chunk["header"] for chunk in file_chunks)
        results.append(
            (
                first_chunk["encoding"],
                first_chunk["delimiter"],
                [first_chunk["header"], *rows],
            )
        )
    return results


def assert_matches_brute_force(chunks_df, contents):
    for content, actual in zip(contents, collect_parse_results(chunks_df), strict=True):
        assert (None if isinstance(actual, str) else actual) == parse_csv(
            content
        ), content


def generate_fuzz_inputs(rng, count):
    for _ in range(count):
        text = "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(15)))
        codec = rng.choice(CODECS)
        yield from (text.encode(codec), f"a,b,c\n{text}".encode(codec))


def tables(rng, count):
    """Yield CSV files with record-like text in quoted cells and stray quotes in unquoted cells."""

    def generate_cell():
        text = "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(9))).replace(
            '"', '""'
        )
        return rng.choice([f'"{text}"', f'"{text}"', "", 'a"', "я", "b\rc"])

    for _ in range(count):
        delimiter = rng.choice(",;\t|")
        line_sep = rng.choice(["\n", "\r\n", "\n\n"])
        rows = [
            [generate_cell() for _ in range(rng.randint(1, 3))]
            for _ in range(rng.randrange(12))
        ]
        text = line_sep.join(
            map(delimiter.join, [['"a"', "b", "c"], *rows])
        ) + rng.choice(["", line_sep])
        yield text.encode(rng.choice(CODECS)) + rng.choice(
            [b""] * 6 + [b"\n\xff", b'\n"']
        )


@pytest.mark.parametrize("piece_bytes", [3, 2**18])
def test_archived_files_match_reference_parser(spark, piece_bytes):
    rng = random.Random(piece_bytes)
    contents = [*generate_fuzz_inputs(rng, 3_000), *tables(rng, 500)]
    chunks_df = drop_folder.decode_csv(
        make_archive_df(spark, contents), piece_bytes=piece_bytes
    )
    assert_matches_brute_force(chunks_df, contents)


@pytest.mark.parametrize(("range_bytes", "piece_bytes"), [(2, 100), (7, 3), (40, 11)])
def test_parsed_records_are_independent_of_split_boundaries(
    spark, tmp_path, range_bytes, piece_bytes
):
    rng = random.Random(range_bytes)
    contents = [
        b"",
        b"\xef\xbb\xbf",
        b'\xef\xbb\xbf"a\n\xff"',
        *generate_fuzz_inputs(rng, 150),
        *tables(rng, 200),
    ]
    chunks_df = drop_folder.decode_csv(
        write_and_read_drops(spark, tmp_path, contents), range_bytes, piece_bytes
    )
    assert_matches_brute_force(chunks_df, contents)


def test_large_multiline_csv_is_split_across_tasks(spark, tmp_path):
    content = b"a,b\n" + b"".join(
        b'%d,"x\n1,""y""\nz"\n' % row_id for row_id in range(20_000)
    )
    files_df = write_and_read_drops(spark, tmp_path, [content])
    paths_df = files_df.selectExpr("*", "folder || '/' || file_name AS content")
    total_bytes = F.sum(F.coalesce("end", F.lit(len(content))) - F.col("start"))
    bytes_by_partition = dict(
        split_into_spans(paths_df, 8, 2_000)
        .groupBy(F.spark_partition_id())
        .agg(total_bytes)
        .collect()
    )
    assert sum(bytes_by_partition.values()) == len(content)
    assert max(bytes_by_partition.values()) < len(content) / 4
    assert_matches_brute_force(drop_folder.decode_csv(files_df, 2_000), [content])


def test_preserves_raw_cell_values(spark):
    text = 'Код;b\r\n\r\n 007 ;"x;""y""\r\nz"\nnan\na"b;c\rd'
    expected_rows = [["Код", "b"], [" 007 ", 'x;"y"\r\nz'], ["nan"], ['a"b', "c\rd"]]
    chunks_df = drop_folder.decode(make_archive_df(spark, [text.encode("cp1251")]))
    assert collect_parse_results(chunks_df) == [("windows-1251", ";", expected_rows)]


def test_parses_very_long_cells_and_records(spark):
    contents = [
        b"a\n" + b"x" * 500_000,
        b'a\n"' + b'x""\n' * 200_000 + b'"',
        b'"a",' * 100_000,
    ]
    chunks_df = drop_folder.decode(make_archive_df(spark, contents))
    assert [rows for _, _, rows in collect_parse_results(chunks_df)] == [
        [["a"], ["x" * 500_000]],
        [["a"], ['x"\n' * 200_000]],
        [["a"] * 100_000 + [""]],
    ]


EXPECTED_ERRORS = {
    b"": "no header",
    b"\xef\xbb\xbf\r\n\n": "no header",
    b"a\n\x98": "neither utf-8 nor windows-1251",
    b'a\n"b': "a quote is never closed",
    b'a\n"b"c': "broken quoting in record 1",
    b'a\n1\n\n2\n"b"c\n4\n': "broken quoting in record 3",
    b"a,b\n1,2\n1,2,": "record 2 has more cells than the header",
}


@pytest.mark.parametrize("range_bytes", [3, 100])
def test_rejects_entire_malformed_file_with_error_message(spark, tmp_path, range_bytes):
    chunks_df = drop_folder.decode_csv(
        write_and_read_drops(spark, tmp_path, EXPECTED_ERRORS), range_bytes
    )
    assert collect_parse_results(chunks_df) == list(EXPECTED_ERRORS.values())
